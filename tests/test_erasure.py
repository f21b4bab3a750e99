"""Erasure of customers from lasting tables. The rows are made up."""

import datetime as dt

from ossmill.jobs import customers
from ossmill.plans import erasure
from ossmill.plans.layers import Workspace
from tests.conftest import SMALL


def test_former_customers_have_only_terminated_services(spark):
    people = spark.createDataFrame([(1,), (2,), (3,), (4,), (5,)], "customer_id long")
    rows = [(1, "TERMINATED"), (1, "TERMINATED"), (2, "TERMINATED"), (2, "ACTIVE"), (3, "TERMINATED"), (3, None), (4, "terminated"),
            (9, "TERMINATED"), (None, "TERMINATED")]
    services = spark.createDataFrame(rows, "customer_id long, service_status string")
    assert [r.customer_id for r in erasure.former_customers(people, services).collect()] == [1]


def test_unparsed_lines_go_if_they_name_the_customer(spark):
    texts = ['{"customer_id": 17, "pl', '{"customer_id": 170', "x17y", "0017", '{"a": 1.17}', None, None, None]
    rows = spark.createDataFrame([(k, {5: 17, 6: 18}.get(k), t) for k, t in enumerate(texts)], "line_no int, customer_id long, corrupt_record string")
    ids = spark.createDataFrame([(17,)], "customer_id long")
    gone, kept = ({r.line_no for r in erasure.split_off(rows, ids, "customer_id", how).collect()} for how in ("left_semi", "left_anti"))
    assert gone == {0, 2, 4, 5} and kept == {1, 3, 6, 7}


def test_a_second_erasure_finds_nothing(spark):
    ws = Workspace(spark, label="test-erasure")
    customers.land_customer_tables(spark, SMALL, ws)
    names = [t for t, _ in erasure.SOURCES.values()] + list(erasure.DERIVED)
    before = {t: (ws.table(t).schema, ws.partition_columns(t), ws.table(t)) for t in names}
    ids = erasure.former_customers(ws.table("bronze.oss_customers"), ws.table("silver.services"))
    asked = {r.customer_id for r in ids.collect()}
    first = {r.table_name: r for r in customers.customer_erasure(spark, SMALL, root=ws.root).collect()}
    assert first["customers"].rows_erased == len(asked) > 0
    later = Workspace(spark, root=ws.root)
    for table, (schema, parts, rows) in before.items():
        column = dict(erasure.SOURCES.values()).get(table, "customer_id")
        now = later.table(table)
        assert (sorted(now.schema.names), later.partition_columns(table)) == (sorted(schema.names), parts)
        assert now.where(now[column].isin(asked)).isEmpty()
        others = rows.where(rows[column].isNull() | ~rows[column].isin(asked)).select(now.columns)
        assert now.exceptAll(others).isEmpty()
        if table != "bronze.provisioning_events":
            assert others.exceptAll(now).isEmpty()
    again = spark.createDataFrame([(i,) for i in asked], "customer_id long")
    for r in customers.customer_erasure(spark, SMALL, again, ws.root).collect():
        assert (r.rows_before, r.rows_erased, r.rows_after) == (first[r.table_name].rows_after, 0, first[r.table_name].rows_after)


def test_a_table_without_rows_and_unknown_customers(spark):
    ws = Workspace(spark, label="test-erasure-empty")
    ws.overwrite(spark.createDataFrame([], "customer_id long, created_at timestamp"), "bronze.oss_customers")
    ws.overwrite(spark.createDataFrame([(None, dt.datetime(2026, 6, 1)), (3, None)], "oss_customer_id__c long, at timestamp"), "bronze.crm_accounts")
    report = erasure.erase_customers(ws, spark.createDataFrame([(None,), (4,), (4,)], "customer_id long")).collect()
    assert sorted(map(tuple, report)) == [("crm_accounts", 2, 0, 2), ("customers", 0, 0, 0)]
