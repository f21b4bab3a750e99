"""Write web pages as WARC archives, and find and read their records again.

Every task writes one archive of gzip members, one for each record. A payload
of some size that occurs more than once is stored once, and the other pages
refer to it. The index of all records has two levels: lines sorted by URL key
(the host's labels in reverse, then the path) lie in compressed blocks, and a
sparse directory names the first key of every block. A lookup searches the
directory, reads one block and then only the records it names.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import os
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from ossmill.config import new_run_dir
from ossmill.llm.arrays import text_slices

#: Payloads of at least this many bytes are stored once.
SHARED_BYTES = 1000

#: Index lines in a compressed block.
BLOCK_LINES = 3000

#: Bytes that are read of an archive at once.
READ_BYTES = 4 << 20

#: The WARC profile of records whose payload another record has.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CAPTURES = StructType([StructField("key", StringType()), StructField("archive", StringType()),
                       StructField("at", LongType()), StructField("size", LongType())])

RECORDS = StructType([StructField(name, StringType()) for name in ("record_id", "url", "record_type", "refers_to", "payload_digest")]
                     + [StructField("payload_bytes", LongType()), StructField("payload", BinaryType())])


def url_key(url: Column) -> Column:
    """The sort key of a URL: `com,example,www)/path` for `https://WWW.example.com/path`; '' without a URL."""
    host = F.lower(F.regexp_extract(url, r"^(?:[^:/?#]*://)?([^/?#]*)", 1))
    rest = F.regexp_extract(url, r"(?s)^(?:[^:/?#]*://)?[^/?#]*(.*)$", 1)
    return F.coalesce(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest), F.lit(""))


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{os.path.abspath(folder)}")


def _urn(page_id: str | None) -> str:
    return f"<urn:page:{quote(page_id or '', safe='')}>"


def _record(page: dict, date: str) -> bytes:
    payload, url = page["html"] or b"", page["url"]
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    headers = {"WARC-Type": "revisit" if page["same_as"] is not None else "response", "WARC-Record-ID": _urn(page["id"]), "WARC-Date": date,
               "WARC-Payload-Digest": f"sha1:{page['digest']}", "Content-Type": "application/http;msgtype=response"}
    if url is not None:
        headers["WARC-Target-URI"] = quote(url, safe="%:/?#[]@!$&'()*+,;=~")
    if page["same_as"] is not None:
        headers |= {"WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": _urn(page["same_as"])}
    else:
        block += payload
    headers["Content-Length"] = str(len(block))
    head = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return gzip.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def _write_archive(folder: str, date: str):
    """Write one task's pages to an archive; yields the key and place of every record."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each attempt of a task writes a file of its own, and only the rows of one that ends well name it.
        store, path = _store(folder)
        name, out, at = f"{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in text_slices(batches, "html"):
            if out is None:
                store.create_dir(path, recursive=True)
                out = store.open_output_stream(f"{path}/{name}", compression=None)
            records = [_record(page, date) for page in batch.to_pylist()]
            out.write(b"".join(records))
            starts = [at := at + size for size in [0, *map(len, records[:-1])]]
            at += len(records[-1])
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array([name] * len(records)), pa.array(starts), pa.array(list(map(len, records)))],
                                             schema=_arrow(CAPTURES))
        if out is not None:
            out.close()

    return write


def _arrow(schema: StructType) -> pa.Schema:
    kinds = {StringType(): pa.string(), LongType(): pa.int64(), BinaryType(): pa.binary()}
    return pa.schema([(field.name, kinds[field.dataType]) for field in schema])


def write_archives(pages: DataFrame, folder: str, date: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   shared_bytes: int = SHARED_BYTES) -> DataFrame:
    """Write a record for every page to archives in `folder`; returns the key and place of every record.

    A null html is an empty payload. Of pages with equal payloads of at least `shared_bytes`, that with the
    largest id is a response (those, if the id repeats) and the others revisit it. `date` is the records' WARC-Date.
    """
    id_, html = F.col(f"`{id_col}`"), F.coalesce(F.col(f"`{html_col}`").cast("binary"), F.lit(b""))
    rows = pages.select(id_.alias("own"), id_.cast("string").alias("id"), F.col(f"`{url_col}`").alias("url"), html.alias("html"),
                        F.sha1(html).alias("digest"), url_key(F.col(f"`{url_col}`")).alias("key"))
    large = F.length("html") >= shared_bytes
    repeated = rows.where(large).groupBy("digest").agg(F.max("own").alias("response"), F.count(F.lit(1)).alias("n")).where("n > 1")
    same_as = F.when(~F.col("own").eqNullSafe(F.col("response")), F.col("response").cast("string"))
    columns = ("id", "url", "html", "digest", "key")
    shared = rows.where(large).join(repeated, "digest", "left").select(*columns, same_as.alias("same_as"))
    alone = rows.where(~large).select(*columns, F.lit(None).cast("string").alias("same_as"))
    written = shared.unionByName(alone).mapInArrow(_write_archive(f"{folder}/archives", date), CAPTURES)
    written.write.parquet(f"{folder}/captures")
    return pages.sparkSession.read.schema(CAPTURES).parquet(f"{folder}/captures")


def _write_index(folder: str):
    """Write one sorted range of captures as blocks and a directory; yields its name, first and last key."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _store(folder)
        name, blocks, at, directory, lines = uuid.uuid4().hex, None, 0, [], []
        last = None

        def close_block() -> None:
            nonlocal at
            block = zlib.compress("\n".join(map(json.dumps, lines)).encode())
            blocks.write(block)
            directory.append(json.dumps([lines[0][0], at, len(block)]))
            at += len(block)
            lines.clear()

        for batch in batches:
            if blocks is None and len(batch):
                store.create_dir(path, recursive=True)
                blocks = store.open_output_stream(f"{path}/{name}.blocks")
            for line in zip(*(column.to_pylist() for column in batch.columns)):
                lines.append(line)
                last = line[0]
                if len(lines) == BLOCK_LINES:
                    close_block()
        if blocks is None:
            return
        if lines:
            close_block()
        blocks.close()
        with store.open_output_stream(f"{path}/{name}.directory") as out:
            out.write("\n".join(directory).encode())
        yield pa.RecordBatch.from_pylist([{"name": name, "first": json.loads(directory[0])[0], "last": last}])

    return write


def write_index(captures: DataFrame, folder: str) -> None:
    """Index the captures of `write_archives` under `folder`. Captures with one key can fill several parts."""
    ordered = captures.repartitionByRange("key", "archive", "at").sortWithinPartitions("key", "archive", "at")
    ordered.mapInArrow(_write_index(f"{folder}/index"), "name string, first string, last string").write.parquet(f"{folder}/parts")


def _search_index(folder: str):
    """Look up sorted pairs of an index part and a key; yields the captures."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _store(folder)
        part, firsts, places, opened, keys, lines, found = None, [], [], None, [], [], []
        for batch in batches:
            for name, key in zip(batch.column("part").to_pylist(), batch.column("key").to_pylist()):
                if name != part:
                    with store.open_input_stream(f"{path}/{name}.directory") as file:
                        directory = [json.loads(line) for line in file.read().decode().split("\n")]
                    part, opened, firsts, places = name, None, [entry[0] for entry in directory], [entry[1:] for entry in directory]
                # Lines with the key can begin at the end of the block before the first that starts with it.
                for block in range(max(0, bisect_left(firsts, key) - 1), bisect_right(firsts, key)):
                    if block != opened:
                        with store.open_input_file(f"{path}/{part}.blocks") as file:
                            text = zlib.decompress(file.read_at(places[block][1], places[block][0])).decode()
                        opened, lines = block, [json.loads(line) for line in text.split("\n")]
                        keys = [line[0] for line in lines]
                    found += lines[bisect_left(keys, key):bisect_right(keys, key)]
                    if len(found) >= BLOCK_LINES:
                        yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*found)], schema=_arrow(CAPTURES))
                        found = []
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*found)], schema=_arrow(CAPTURES))

    return search


def find_captures(keys: DataFrame, folder: str) -> DataFrame:
    """The captures of each distinct `url_key` in the column `key`; unknown keys have none.

    The first and last keys of the index parts, one for each task that wrote the index, are sent to all tasks.
    """
    parts = sorted(keys.sparkSession.read.schema("name string, first string, last string").parquet(f"{folder}/parts").collect(), key=lambda part: part[1:])
    firsts, lasts = [part["first"] for part in parts], [part["last"] for part in parts]

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [(parts[k]["name"], key) for key in batch.column("key").to_pylist()
                     for k in range(bisect_left(lasts, key), bisect_right(firsts, key))]
            yield pa.RecordBatch.from_arrays([pa.array([pair[k] for pair in pairs], pa.string()) for k in (0, 1)], names=["part", "key"])

    wanted = keys.select("key").where(F.col("key").isNotNull()).distinct().mapInArrow(route, "part string, key string")
    ordered = wanted.repartitionByRange("part", "key").sortWithinPartitions("part", "key")
    return ordered.mapInArrow(_search_index(f"{folder}/index"), CAPTURES)


def _headers(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def _page_id(urn: str | None) -> str | None:
    return unquote(urn[len("<urn:page:"):-1]) or None if urn else None


def parse_record(member: bytes) -> dict[str, object]:
    """The columns of `read_records` from one gzip member of an archive. A payload that does not have its digest is an error."""
    head, block = zlib.decompress(member, 31).split(b"\r\n\r\n", 1)
    record = _headers(head)
    http, payload = block[:int(record["Content-Length"])].split(b"\r\n\r\n", 1)
    kind, digest, size = record["WARC-Type"], record["WARC-Payload-Digest"].removeprefix("sha1:"), int(_headers(http)["Content-Length"])
    if kind == "response" and (len(payload), hashlib.sha1(payload).hexdigest()) != (size, digest):
        raise ValueError(f"damaged record {record['WARC-Record-ID']}")
    return {"record_id": _page_id(record["WARC-Record-ID"]), "url": record.get("WARC-Target-URI"), "record_type": kind,
            "refers_to": _page_id(record.get("WARC-Refers-To")), "payload_digest": digest, "payload_bytes": size,
            "payload": payload if kind == "response" else None}


def read_records(captures: DataFrame, folder: str) -> DataFrame:
    """Read the records of captures: record_id, url, record_type, refers_to, payload_digest, payload_bytes and payload.

    A revisit has the size and digest of the payload it shares, but a null payload.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _store(f"{folder}/archives")
        name, file, data, begin, records, held = None, None, b"", 0, [], 0
        for batch in batches:
            for archive, at, size in zip(*(batch.column(c).to_pylist() for c in ("archive", "at", "size"))):
                if archive != name:
                    name, file, data, begin = archive, store.open_input_file(f"{path}/{archive}"), b"", 0
                if not begin <= at <= at + size <= begin + len(data):
                    data, begin = file.read_at(max(size, READ_BYTES), at), at
                records.append(parse_record(data[at - begin:at - begin + size]))
                held += records[-1]["payload_bytes"]
                if held >= READ_BYTES or len(records) == BLOCK_LINES:
                    yield pa.RecordBatch.from_pylist(records, _arrow(RECORDS))
                    records, held = [], 0
        if records:
            yield pa.RecordBatch.from_pylist(records, _arrow(RECORDS))

    return captures.repartitionByRange("archive", "at").sortWithinPartitions("archive", "at").mapInArrow(read, RECORDS)


def archive_report(pages: DataFrame, date: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Archive all pages, look them up by their URLs and report what their records hold."""
    folder = new_run_dir(pages.sparkSession, "web-archive")
    write_index(write_archives(pages, folder, date, id_col, url_col, html_col), folder)
    keys = pages.select(url_key(F.col(f"`{url_col}`")).alias("key"))
    kind = pages.schema[id_col].dataType
    return read_records(find_captures(keys, folder), folder).select(
        F.col("record_id").cast(kind).alias(id_col), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(kind).alias("refers_to"))
