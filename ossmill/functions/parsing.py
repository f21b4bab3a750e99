"""Decoding and parsing of message payloads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ossmill.functions.timecols import parse_iso_timestamp, utc_date

# The six fields of an alarm message, in landing order.
ALARM_FIELDS = ("alarm_id", "severity", "alarm_type", "equipment_id", "timestamp", "details")

_CORRUPT = "_corrupt_record"

# Fixed schema of a landed alarm: five text fields and the alarm instant.
ALARM_SCHEMA = T.StructType(
    [T.StructField(n, T.StringType()) for n in ALARM_FIELDS[:4]]
    + [T.StructField("timestamp", T.TimestampType()), T.StructField("details", T.StringType())]
)

# Bronze alarm columns: the six fields plus enqueue time and its UTC date.
BRONZE_ALARM_COLUMNS = ALARM_FIELDS + ("ingestion_time", "ingestion_date")

# The message is read with every field as text so that no type mismatch can
# mark a well-formed message corrupt; the timestamp is parsed afterwards.
_RAW_ALARM_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in ALARM_FIELDS])


def decode_utf8(body: Column) -> Column:
    """Bytes to text; NULL unless the bytes are valid UTF-8."""
    text = body.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def decode_utf8_lenient(body: Column) -> Column:
    """Bytes to text with each invalid sequence replaced by U+FFFD."""
    return F.make_valid_utf8(body.cast("string"))


#: JSON as the standard has it: double quotes only, and no NaN or Infinity.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_one_json_value(text: Column) -> Column:
    """Whether text is one JSON value with nothing after it, which the parser alone would skip."""
    listed = F.from_json(F.concat(F.lit("["), text, F.lit(',"#end"]')), T.ArrayType(T.StringType()), STRICT_JSON)
    return F.coalesce((F.size(listed) == 2) & (F.element_at(listed, -1) == "#end"), F.lit(False))


def parse_json_object(text: Column, schema: T.StructType) -> Column:
    """Parse text as one JSON object; NULL for malformed or non-object text.

    The text is parsed once, as the first of two objects in a list. If
    anything followed its object, the list would be malformed or longer.
    """
    end = T.StructField("#end", T.StringType())
    listed = T.ArrayType(T.StructType([*schema.fields, end]))
    whole = T.StructType([T.StructField("list", listed), T.StructField(_CORRUPT, T.StringType())])
    parsed = F.from_json(
        F.concat(F.lit('{"list":['), text, F.lit(',{"#end":""}]}')),
        whole,
        {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT, **STRICT_JSON},
    )
    items = parsed["list"]
    one = parsed[_CORRUPT].isNull() & (F.size(items) == 2) & F.get(items, F.lit(1))["#end"].isNotNull()
    return F.when(one, F.get(items, F.lit(0)))


def parse_alarm_body(body: Column) -> Column:
    """Message bytes to the alarm struct.

    A NULL, empty, truncated, non-UTF-8 or otherwise invalid body gives a
    struct of NULL fields. An unparseable timestamp is NULL alone. Values are
    kept as sent.
    """
    obj = parse_json_object(decode_utf8(body), _RAW_ALARM_SCHEMA)
    return F.struct(
        *[obj[n].alias(n) for n in ALARM_FIELDS[:4]],
        parse_iso_timestamp(obj["timestamp"]).alias("timestamp"),
        obj["details"].alias("details"),
    )


def alarm_columns(body: Column, enqueued_time: Column) -> list[Column]:
    """Bronze alarm columns from a message body and its enqueue time."""
    parsed = parse_alarm_body(body)
    return [parsed[n].alias(n) for n in ALARM_FIELDS] + [
        enqueued_time.alias("ingestion_time"),
        utc_date(enqueued_time).alias("ingestion_date"),
    ]


def alarm_value(details: Column) -> Column:
    """Field ``value`` of the details JSON as a double, when numeric or numeric text."""
    value = F.get_json_object(details, "$.value")
    # A cast alone would also take NaN, Infinity and Java's suffixes such as 1d. Other text becomes '', which is no number.
    return F.regexp_extract(value, r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$", 0).try_cast("double")
