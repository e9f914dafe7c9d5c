"""Snapshots, source checks, CSV seeds, mart tables and stream restarts on small made-up rows.

All rows here are made up for the tests.
"""

from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martwright import session
from martwright.plans import retail
from martwright.plans.lending import DEFERRAL_SCHEMA
from martwright.sources.catalog import SchemaMismatchError, ensure_database, materialize_table, register_source
from martwright.sources.seeds import load_seed
from martwright.sources.buckets import BucketedReport
from martwright.sources.snapshots import SnapshotStore
from martwright.streaming import retail as streams
from martwright.streaming.changelog import KeyedChangelog
from martwright.streaming.lending import enquiries_without_documents, maintain_enquiry_documents, upsert_deferral_stream
from martwright.streaming.sources import read_stream
from martwright.sources.tables import RETAIL_SCHEMAS


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_snapshot_failed_build_keeps_previous_version(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path / "snap"))
    schema = "k string, v int"
    assert store.read("r", schema).count() == 0
    store.publish("r", spark.createDataFrame([("a", 1)], schema))

    def broken(prior):
        return prior.select("k", F.raise_error("stopped mid-run").cast("int").alias("v"))

    with pytest.raises(Exception):
        store.refresh("r", schema, broken)
    assert bag(store.read("r", schema)) == Counter({("a", 1): 1})
    assert store.published("r")[0] == 1
    again = store.refresh("r", schema, lambda p: p.withColumn("v", F.col("v") + 1))
    assert bag(again) == Counter({("a", 2): 1}) and store.published("r")[0] == 2
    version, third = store.refresh_versioned("r", schema, lambda p: p.withColumn("v", F.col("v") * 10))
    assert version == 3 == store.published("r")[0] and bag(third) == Counter({("a", 20): 1})


def test_register_source_rejects_mismatched_files(spark, tmp_path):
    ok = str(tmp_path / "ok.parquet")
    spark.createDataFrame([("P1", 1)], "propno string, n int").write.parquet(ok)
    location = str(tmp_path / "catalog")
    assert register_source(spark, "grp_a", "t_ok", ok, "propno string, n int", location).count() == 1
    assert spark.table("grp_a.t_ok").count() == 1
    with pytest.raises(SchemaMismatchError):
        register_source(spark, "grp_a", "t_missing", ok, "propno string, other string", location)
    with pytest.raises(SchemaMismatchError):
        register_source(spark, "grp_a", "t_type", ok, "propno string, n bigint", location)


def test_load_seed_crlf_quotes_and_nulls(spark, tmp_path):
    path = tmp_path / "orders.csv"
    path.write_bytes(b'id,user_id,order_date,status\r\n1,7,2018-01-01,"placed"\r\n'
                     b'2,,2018-01-02,""\r\n3,8,,\r\n4,9,2018-01-03," a ""b"", c "\r\n')
    df = load_seed(spark, str(path), RETAIL_SCHEMAS["raw_orders"])
    got = {r.id: tuple(r) for r in df.collect()}
    assert got[1][3] == "placed"
    assert got[2][1] is None and got[2][3] == ""
    assert got[3][2] is None and got[3][3] is None
    assert got[4][3] == ' a "b", c '
    bad = tmp_path / "bad.csv"
    bad.write_text('id,user_id,order_date,status\nx1,7,2018-01-01,"placed"\n')
    with pytest.raises(Exception):
        load_seed(spark, str(bad), RETAIL_SCHEMAS["raw_orders"]).collect()


def test_mart_table_rebuild_replaces_contents(spark, tmp_path):
    root = str(tmp_path / "marts")
    ensure_database(spark, "mart_test", root)
    materialize_table(spark.createDataFrame([(1,), (2,)], "x int"), "mart_test.t", root)
    table = materialize_table(spark.createDataFrame([(3,)], "x int"), "mart_test.t", root)
    assert bag(table) == Counter({(3,): 1})


def test_changelog_counts_a_replayed_batch_once(spark, tmp_path):
    log = KeyedChangelog(str(tmp_path / "log"), ["k"], "k string, n bigint")
    first = spark.createDataFrame([("a", 1), (None, 2)], "k string, n bigint")
    log.write_batch(first, 0)
    log.write_batch(first, 0)
    log.write_batch(spark.createDataFrame([("a", 5)], "k string, n bigint"), 1)
    assert log.updates(spark).count() == 3
    assert bag(log.current(spark)) == Counter({("a", 5): 1, (None, 2): 1})


PAYMENTS = [(1, 10, "credit_card", 1050), (2, 10, "coupon", None), (3, 11, "cash", 200), (4, None, "gift_card", 5),
            (5, 10, "credit_card", -75), (5, 10, "credit_card", -75), (6, 12, " coupon", 300), (7, 11, None, 1)]


def test_stream_restart_neither_loses_nor_repeats(spark, tmp_path):
    incoming, state = str(tmp_path / "incoming"), str(tmp_path / "state")
    schema = RETAIL_SCHEMAS["raw_payments"]
    parts = [PAYMENTS[0:3], PAYMENTS[3:5], PAYMENTS[5:7], PAYMENTS[7:]]
    for i, part in enumerate(parts[:2]):
        spark.createDataFrame(part, schema).coalesce(1).write.parquet(f"{incoming}/part{i}")
    stream = read_stream(spark, f"{incoming}/*", schema, max_files_per_trigger=1)
    streams.await_all(streams.maintain_order_payments(stream, state))
    for i, part in enumerate(parts[2:], start=2):
        spark.createDataFrame(part, schema).coalesce(1).write.parquet(f"{incoming}/part{i}")
    stream = read_stream(spark, f"{incoming}/*", schema, max_files_per_trigger=1)
    streams.await_all(streams.maintain_order_payments(stream, state))
    expected = retail.order_payment_amounts(retail.stage_payments(spark.createDataFrame(PAYMENTS, schema)))
    got = streams.current_order_payments(spark, state)
    assert bag(got) == bag(expected)
    row = {r.order_id: r for r in got.collect()}[10]
    assert (row.credit_card_amount, row.coupon_amount, row.total_amount) == (
        Decimal("9.00"), Decimal("0.00"), Decimal("9.00"))


def test_seed_with_reordered_header_fails(spark, tmp_path):
    path = tmp_path / "orders.csv"
    path.write_text("user_id,id,order_date,status\n7,1,2018-01-01,placed\n")
    with pytest.raises(Exception, match="header"):
        load_seed(spark, str(path), RETAIL_SCHEMAS["raw_orders"]).collect()


def test_source_with_one_bad_file_fails(spark, tmp_path):
    path = str(tmp_path / "parts")
    spark.createDataFrame([(1, "a")], "id bigint, name string").coalesce(1).write.parquet(path)
    register_source(spark, "parts_test", "t", path, "id bigint, name string", str(tmp_path / "db"))
    spark.createDataFrame([(2,)], "id bigint").coalesce(1).write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatchError, match="name"):
        register_source(spark, "parts_test", "t", path, "id bigint, name string", str(tmp_path / "db"))


@pytest.mark.parametrize("bucketed", [False, True])
def test_holds_of_one_application_arrive_in_several_batches(spark, tmp_path, bucketed):
    schema = "szloanapplnno string, isrno int, szdoccode string, szreasoncode string, iholdpercent int, " \
             "fholdamount decimal(18,2), creleasedyn string, dtreleased timestamp_ntz"
    reasons = spark.createDataFrame([("R1", "HP", "late")], "sz_reason_code string, sz_reason_type_code string, sz_reason_desc string")
    conditions = spark.createDataFrame([], "szsystemname string, szcondition string, szdesc string")
    incoming, name = str(tmp_path / "incoming"), "tbl_trn_deferral"
    store = (BucketedReport(spark, str(tmp_path / "buckets"), name, DEFERRAL_SCHEMA, "propno", 8) if bucketed
             else SnapshotStore(spark, str(tmp_path / "snapshots")))
    old = [("A", 99), ("B", 98), (None, 97)]
    store.publish(*[] if bucketed else [name], spark.createDataFrame(old, "propno string, sl_no int").selectExpr(
        "propno", "sl_no", *[f"cast(null as {t}) as {n}" for n, t in (
            ("document_name", "string"), ("hold_reason", "string"), ("hold_percent", "int"), ("hold_amount", "decimal(18,2)"),
            ("hold_release_status", "string"), ("hold_released_date", "timestamp_ntz"), ("update_on", "timestamp_ntz"))]))
    for serials in ((1, 2), (3, 4)):  # stopped and started again in between
        for n in serials:
            row = [("A", n, "D", "R1", 10, None, "N", None), (None, n, "D", "R1", 10, None, "N", None)]
            spark.createDataFrame(row, schema).coalesce(1).write.mode("append").parquet(incoming)
        stream = read_stream(spark, incoming, schema, max_files_per_trigger=1)
        upsert_deferral_stream(stream, reasons, conditions, None, store, datetime(2024, 2, 15), str(tmp_path / "cp")).awaitTermination()
    rows = (store.read() if bucketed else store.read(name, DEFERRAL_SCHEMA)).collect()
    assert sorted((r.propno or "", r.sl_no) for r in rows) == [("", 97), ("A", 1), ("A", 2), ("A", 3), ("A", 4), ("B", 98)]


def test_orders_arrive_again_in_any_order(spark, tmp_path):
    """Order 1 moves to another customer, order 2's old version comes last; the stream stops and starts in between."""
    incoming, state, schema = str(tmp_path / "incoming"), str(tmp_path / "state"), RETAIL_SCHEMAS["raw_orders"]
    rows = [(1, 7, None, "placed"), (2, 7, None, "returned"), (1, 8, None, "shipped"), (2, 7, None, "placed"), (3, None, None, "Odd")]
    for part in (rows[:2], rows[2:]):
        for row in part:
            spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(incoming)
        streams.await_all(streams.maintain_current_orders(read_stream(spark, incoming, schema, max_files_per_trigger=1), state))
    got = {r.user_id: (r.number_of_orders, r.open_orders, r.returned_orders, r.other_orders) for r in
           streams.current_customer_orders(spark, state).collect()}
    assert got == {7: (1, 0, 1, 0), 8: (1, 1, 0, 0), None: (1, 0, 0, 1)}


def test_documents_before_and_after_their_enquiry(spark, tmp_path):
    """Both streams stop and start in between; the document of enquiry B is a day late."""
    day = lambda n: datetime(2024, 1, 1 + n % 31, 10) if n < 31 else datetime(2024, 2, n - 30, 10)
    root, schemas = str(tmp_path), ("enquiry_no string, enquiry_completed_date timestamp_ntz", "sz_application_no string, dt_doc_date timestamp_ntz")
    runs = [([("A", day(0)), ("B", day(0))], [("C", day(30))]), ([("C", day(0)), ("A", day(0)), ("D", None)], [("B", day(31)), ("A", None)])]
    for parts in runs:
        for name, rows, schema in zip("ed", parts, schemas):
            spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{root}/{name}")
        streams.await_all(maintain_enquiry_documents(*[read_stream(spark, f"{root}/{n}", s) for n, s in zip("ed", schemas)], f"{root}/state"))
    found = enquiries_without_documents(spark, f"{root}/state", datetime(2024, 3, 1))
    assert sorted(r.enquiry_no for r in found.collect()) == ["A", "B"]
    assert enquiries_without_documents(spark, f"{root}/state", datetime(2024, 1, 20)).count() == 0


def test_partitions_follow_the_size_of_a_table(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_PARTITION", 10)
    names = ("spark.sql.shuffle.partitions", "spark.sql.files.minPartitionNum", "spark.sql.adaptive.coalescePartitions.enabled")
    settings = lambda: [spark.conf.get(n, None) for n in names]
    usual = settings()
    for rows, inside in ((30, usual), (300, ["30", "30", "false"])):
        with session.partitions_for(spark.range(rows)):
            assert settings() == inside
            tasks = spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count().rdd.getNumPartitions()
            assert rows == 30 or tasks == 30
        assert settings() == usual


def test_payment_checks_keep_no_ids_in_state(spark, tmp_path):
    incoming, state = str(tmp_path / "incoming"), str(tmp_path / "state")
    schema = RETAIL_SCHEMAS["raw_payments"]
    orders = spark.createDataFrame([(10, 1, None, "placed"), (11, 1, None, "placed")], RETAIL_SCHEMAS["raw_orders"])
    payments = [*PAYMENTS, (None, 10, "coupon", 1), (None, 13, "coupon", 1), (1, None, "coupon", 1)]
    for i, part in enumerate((payments[:5], payments[5:])):  # payment 5 comes once before the stop and once after it
        spark.createDataFrame(part, schema).coalesce(1).write.parquet(f"{incoming}/part{i}")
        streams.await_all(streams.maintain_payment_checks(read_stream(spark, f"{incoming}/*", schema), orders, state))
    assert dict(streams.current_payment_checks(spark, state).collect()) == {
        "payment_id_not_null": 2, "payment_id_unique": 2, "payment_method_accepted": 2, "order_id_relationship": 2}
    facts = streams._checks_log(state).current(spark)
    assert facts.where("kind = 'id'").collect() == [("id", None, 2)]
