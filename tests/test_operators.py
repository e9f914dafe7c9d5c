"""Operators and column functions on small hand-built rows.

All rows here are made up for the tests: names, codes and application
numbers are invented, and some values are deliberately malformed.
"""

from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martwright import functions as mf
from martwright.operators import (check_accepted_values, check_not_null, check_relationship, check_unique,
                                  conform_types, exclude_not_in, filter_current_month, global_sequence,
                                  join_theta_left, join_with_multiplicity, latest_per_key, layered_refresh,
                                  lookup_typed_code, pivot_sum, replace_by_key, self_join_composite)
from martwright.operators.refresh import changes_by_key
from martwright.operators.relational import drop_most_unlisted, restrict_to_keys, small_frames
from martwright.plans import lending


def rows(df, *cols):
    return Counter(tuple(r) for r in df.select(*(cols or df.columns)).collect())


def test_cents_to_units(spark):
    df = spark.createDataFrame([(1050,), (-75,), (0,), (None,)], "c bigint")
    got = [r[0] for r in df.select(mf.cents_to_units("c")).collect()]
    assert got == [Decimal("10.50"), Decimal("-0.75"), Decimal("0.00"), None]
    assert df.select(mf.cents_to_units("c")).schema[0].dataType.simpleString() == "decimal(18,2)"


def test_pivot_sum_unlisted_and_null_amounts(spark):
    df = spark.createDataFrame(
        [(1, "cash", Decimal("5.00")), (2, "coupon", None), (3, "coupon", Decimal("1.00")),
         (3, " coupon", Decimal("2.00")), (3, None, Decimal("4.00"))],
        "order_id bigint, payment_method string, amount decimal(18,2)")
    out = {r["order_id"]: r for r in pivot_sum(df, "order_id", "payment_method", ["coupon", "gift_card"],
                                               "amount").collect()}
    assert (out[1]["coupon_amount"], out[1]["gift_card_amount"], out[1]["total_amount"]) == (0, 0, Decimal("5.00"))
    assert (out[2]["coupon_amount"], out[2]["gift_card_amount"], out[2]["total_amount"]) == (None, 0, None)
    assert (out[3]["coupon_amount"], out[3]["total_amount"]) == (Decimal("1.00"), Decimal("7.00"))


def test_varchar_cuts_code_points(spark):
    df = spark.createDataFrame([("ABC",), ("अआइ",), (None,), ("A",)], "s string")
    assert [r[0] for r in df.select(mf.varchar("s", 2)).collect()] == ["AB", "अआ", None, "A"]


def test_conform_types(spark):
    df = spark.createDataFrame([("POS", 7)], "d string, n int")
    out = conform_types(df, [("decision", "d", "varchar(2)"), ("srno", "n", "decimal(38,6)")])
    assert out.collect()[0] == ("PO", Decimal("7.000000"))


def test_current_month_bounds(spark):
    ts = [datetime(2024, 1, 31, 23, 59), datetime(2024, 2, 1, 0, 0), datetime(2024, 2, 29, 23, 59),
          datetime(2024, 3, 1, 0, 0), None]
    df = spark.createDataFrame([(t,) for t in ts], "t timestamp_ntz")
    got = sorted(r[0] for r in filter_current_month(df, "t", datetime(2024, 2, 15, 12)).collect())
    assert got == [datetime(2024, 2, 1, 0, 0), datetime(2024, 2, 29, 23, 59)]


def test_month_functions(spark):
    df = spark.createDataFrame([(datetime(2024, 2, 10, 13),), (datetime(2023, 2, 3),), (None,)], "t timestamp_ntz")
    got = df.select(mf.truncate_to_day("t"), mf.month_start("t"), mf.month_end("t")).collect()
    assert got[0] == (date(2024, 2, 10), date(2024, 2, 1), date(2024, 2, 29))
    assert got[1][2] == date(2023, 2, 28)
    assert got[2] == (None, None, None)


@pytest.mark.parametrize("excluded,expected", [
    ([1], [2]),
    ([1, None], []),
    ([], [1, 2, None]),
])
def test_not_in_null_rules(spark, excluded, expected):
    left = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    right = spark.createDataFrame([(v,) for v in excluded], "e int")
    got = [r[0] for r in exclude_not_in(left, "k", right).collect()]
    assert sorted(got, key=lambda v: (v is None, v)) == expected


def test_typed_code_lookup_gives_a_row_per_type(spark):
    holds = spark.createDataFrame([("H1", "R1"), ("H2", "R9"), ("H3", None)], "h string, code string")
    master = spark.createDataFrame([("R1", "HP", "hold"), ("R1", "DEV_REJ_REASON", "reject")],
                                   "c string, t string, d string")
    out = lookup_typed_code(holds, master, ("code", "c"), "t", "d", {"hp": "HP", "rej": "DEV_REJ_REASON"})
    assert rows(out, "h", "hp", "rej") == Counter({("H1", "hold", None): 1, ("H1", None, "reject"): 1,
                                                  ("H2", None, None): 1, ("H3", None, None): 1})


def test_theta_left_pairs_passing_rows_with_every_lookup_row(spark):
    holds = spark.createDataFrame([("P1", "P1"), ("P2", "D7"), (None, None)], "app string, doc string")
    master = spark.createDataFrame([("a",), ("b",), ("c",)], "desc string")
    out = join_theta_left(holds, master, F.col("doc") == F.col("app"))
    assert rows(out) == Counter({("P1", "P1", "a"): 1, ("P1", "P1", "b"): 1, ("P1", "P1", "c"): 1,
                                 ("P2", "D7", None): 1, (None, None, None): 1})
    salted = join_theta_left(holds, master, F.col("doc") == F.col("app"), max_broadcast_rows=1)
    assert rows(salted) == rows(out)
    copies = holds.where(F.col("app") == "P1").unionByName(holds.where(F.col("app") == "P1"))
    salted = join_theta_left(copies, master, F.col("doc") == F.col("app"), max_broadcast_rows=1, salt_buckets=5)
    assert rows(salted) == Counter({("P1", "P1", "a"): 2, ("P1", "P1", "b"): 2, ("P1", "P1", "c"): 2})


def test_join_keeps_list_multiplicity(spark):
    holds = spark.createDataFrame([("A", 1), ("A", 1), ("B", 2), (None, 3)], "app string, n int")
    keys = spark.createDataFrame([("A",), ("A",), ("A",), ("C",), (None,)], "propno string")
    out = join_with_multiplicity(holds, keys, ["app"], ["propno"])
    assert rows(out) == Counter({("A", 1): 6})


def test_self_join_squares_shared_keys(spark):
    refs = spark.createDataFrame([("P", "F", 1, "x"), ("P", "F", 1, "y"), ("P", "F", None, "z")],
                                 "app string, typ string, srl int, name string")
    keys = spark.createDataFrame([("P",), ("P",)], "propno string")
    comp = ["app", "typ", "srl"]
    selected = join_with_multiplicity(refs.select(*comp), keys, ["app"], ["propno"])
    out = self_join_composite(refs, selected, comp)
    assert out.count() == 8
    assert rows(out, "name") == Counter({("x",): 4, ("y",): 4})


def test_approver_designation_normalises_only_the_employee_side(spark):
    devs = spark.createDataFrame([("123", None), (None, "00123"), (None, None)],
                                 "sz_approval_userid string, sz_userid string")
    emps = spark.createDataFrame([("00123", "Grade 2")], "emp_no string, designation string")
    got = rows(lending.approver_designation(devs, emps), "approval_userid", "approval_designation")
    assert got == Counter({("123", "Grade 2"): 1, ("00123", ""): 1, (None, ""): 1})


def test_full_name_and_numbers(spark):
    df = spark.createDataFrame([("A", None, "C", 9000000001, "5600123456")],
                               "f string, m string, l string, mob bigint, pin string")
    got = df.select(mf.full_name("f", "m", "l"), mf.number_to_text("mob", 20), mf.text_prefix("pin", 6)).collect()[0]
    assert got == ("A  C", "9000000001", "560012")


def test_decode_and_strict_int(spark):
    df = spark.createDataFrame([("Y", " 3"), ("y", "4"), (None, None), ("N", "5 ")], "f string, s string")
    got = df.select(mf.decode_values("f", lending.DEVIATION_STATUS), mf.text_to_int("s")).collect()
    assert [tuple(r) for r in got] == [("Authorized", 3), (None, 4), (None, None), ("Unauthorized/Rejected", 5)]
    bad = spark.createDataFrame([("2.5",)], "s string")
    with pytest.raises(Exception):
        bad.select(mf.text_to_int("s")).collect()


def test_normalize_numeric_id(spark):
    df = spark.createDataFrame([("000087",), ("415",), ("000000",)], "u string")
    assert [r[0] for r in df.select(mf.normalize_numeric_id("u")).collect()] == ["87", "415", "0"]


def test_latest_per_key_ties_and_nulls(spark):
    t1, t2 = datetime(2020, 1, 1), datetime(2021, 1, 1)
    df = spark.createDataFrame(
        [("S", "K", "T", "b", t2), ("S", "K", "T", "a", t2), ("S", "K", "T", "z", t1),
         ("S", "K", "U", "old", t1), ("S", "K", "U", "undated", None),
         ("R", "K", "T", "other state", t1)],
        "st string, tk string, tw string, d string, ts timestamp_ntz")
    keys = ["st", "tk", "tw"]
    newest = {(r.st, r.tw): r.d for r in latest_per_key(df, keys, "ts", ["d"]).collect()}
    assert newest == {("S", "T"): "a", ("S", "U"): "undated", ("R", "T"): "other state"}
    dated = {(r.st, r.tw): r.d for r in latest_per_key(df, keys, "ts", ["d"], nulls_first=False).collect()}
    assert dated[("S", "U")] == "old"


def test_global_sequence_is_gap_free_and_partition_independent(spark):
    data = [(f"A{i % 37:03d}" if i % 11 else None, i % 5, f"x{i % 3}") for i in range(500)]
    data += [data[0]] * 3
    df = spark.createDataFrame(data, "a string, b int, c string")
    one = global_sequence(df.repartition(1), ["a", "b", "c"], "n", num_partitions=3)
    many = global_sequence(df.repartition(13), ["a", "b", "c"], "n", num_partitions=7)
    got1, got2 = one.collect(), many.collect()
    assert sorted(r.n for r in got1) == list(range(1, len(data) + 1))
    assert Counter(tuple(r) for r in got1) == Counter(tuple(r) for r in got2)
    ordered = [tuple(r)[1:] for r in sorted(got1, key=lambda r: r.n)]
    assert ordered == sorted(data, key=lambda r: tuple((v is not None, v) for v in r))


def test_global_sequence_spreads_a_large_group_of_copies(spark):
    data = [("hot", 1)] * 4000 + [(f"k{i:03d}", i) for i in range(200)]
    df = spark.createDataFrame(data, "a string, b int").repartition(4)
    numbered = global_sequence(df, ["a", "b"], "n", num_partitions=8)
    sizes = numbered.rdd.glom().map(len).collect()
    assert sum(sizes) == len(data) and max(sizes) < len(data) / 2
    got = numbered.collect()
    assert sorted(r.n for r in got) == list(range(1, len(data) + 1))
    hot = sorted(r.n for r in got if r.a == "hot")
    assert hot == list(range(hot[0], hot[0] + 4000))


def test_replace_by_key_rules_and_idempotence(spark):
    schema = "k string, v string"
    prior = spark.createDataFrame([("A", "old"), ("B", "old"), (None, "old"), ("C", "dup"), ("C", "dup")], schema)
    fresh = spark.createDataFrame([("A", "new")], schema)
    keys = spark.createDataFrame([("A",), ("B",)], "propno string")
    once = replace_by_key(prior, fresh, keys, "k")
    assert rows(once) == Counter({("A", "new"): 1, (None, "old"): 1, ("C", "dup"): 1})
    assert rows(replace_by_key(once, fresh, keys, "k")) == rows(once)


def test_layered_refresh_equals_passes_in_order(spark):
    schema = "k string, v string"
    prior = spark.createDataFrame([("A", "p"), ("B", "p"), ("C", "p"), (None, "p")], schema)
    k1 = spark.createDataFrame([("A",), ("B",)], "propno string")
    k2 = spark.createDataFrame([("B",), ("D",)], "propno string")
    n1 = spark.createDataFrame([("A", "1"), ("B", "1")], schema)
    n2 = spark.createDataFrame([("B", "2"), ("D", "2")], schema)
    layered = layered_refresh(prior, [(k1, n1), (k2, n2)], "k")
    sequential = replace_by_key(replace_by_key(prior, n1, k1, "k"), n2, k2, "k")
    assert rows(layered) == rows(sequential) == Counter(
        {("A", "1"): 1, ("B", "2"): 1, ("D", "2"): 1, ("C", "p"): 1, (None, "p"): 1})


def test_checks_and_nulls(spark):
    df = spark.createDataFrame([(1, "placed"), (1, None), (None, "Completed"), (None, " shipped"), (2, "placed")],
                               "id bigint, status string")
    assert rows(check_unique(df, "id")) == Counter({(1, 2): 1})
    assert check_not_null(df, "id").count() == 2
    assert rows(check_accepted_values(df, "status", ["placed"])) == Counter({("Completed", 1): 1, (" shipped", 1): 1})
    parent = spark.createDataFrame([(1,)], "pid bigint")
    assert rows(check_relationship(df, "id", parent, "pid"), "id") == Counter({(2,): 1})


def test_small_frames_counts_each_frame_against_the_bound(spark):
    three = spark.range(3)
    empty = spark.range(0)
    four = spark.range(4).repartition(4)
    assert small_frames({"three": three, "empty": empty, "four": four}, max_rows=3) == {
        "three": True, "empty": True, "four": False}


def test_hot_key_is_split_over_tasks(spark):
    """Half of all rows have one key; the join with the counted list must not leave them to one task."""
    small = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
             "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k"}
    before = {k: spark.conf.get(k) for k in small}
    try:
        for k, v in small.items():
            spark.conf.set(k, v)
        key = F.when(F.col("id") % 2 == 0, "hot").otherwise(F.col("id").cast("string")).alias("k")
        rows = spark.range(200_000).select(key, "id")
        listed = spark.createDataFrame([("hot",), ("hot",), ("1",)], "k string")
        out = join_with_multiplicity(rows, listed, ["k"])
        assert len(out.collect()) == 200_001
        assert "SortMergeJoin(skew=true)" in out._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_employee_number_that_is_no_number_matches_nobody(spark):
    deviations = spark.createDataFrame([("7", None), ("TK14", None)], "sz_approval_userid string, sz_userid string")
    employees = spark.createDataFrame([("TK14", "x"), ("007", "Grade 1"), (None, "y")], "emp_no string, designation string")
    out = lending.approver_designation(deviations, employees)
    assert sorted(tuple(r) for r in out.select("approval_userid", "approval_designation").collect()) == [("7", "Grade 1"), ("TK14", "")]


def test_changes_by_key(spark):
    old = spark.createDataFrame([("a", 1), ("a", 1), ("b", 1), ("c", 1), (None, 9), ("e", 5)], "k string, v int")
    new = spark.createDataFrame([("a", 1), ("a", 2), ("c", 1), ("d", 1), (None, 9), ("e", 5)], "k string, v int")
    out = changes_by_key(old, new, spark.createDataFrame([("a",), ("b",), ("d",), ("e",), (None,), ("z",)], "k string"), "k")
    assert sorted(tuple(r) for r in out.collect()) == [
        ("a", "rebuilt", 1, 2, 1, 0), ("b", "removed", 1, 0, 0, 1), ("c", "carried", 1, 1, 0, 0), ("d", "added", 0, 1, 1, 0),
        ("e", "rebuilt", 1, 1, 0, 0)]


@pytest.mark.parametrize("kind", ["bigint", "string"])
def test_rows_are_sifted_before_the_join_with_listed_keys(spark, kind):
    df = spark.range(-5_000, 5_000).select(F.col("id").cast(kind).alias("k"), "id").unionByName(
        spark.createDataFrame([(None, 0)], f"k {kind}, id bigint"))
    keys = spark.range(-5_000, 5_000, 10).select(F.col("id").cast(kind)).unionByName(spark.createDataFrame([(None,)], f"id {kind}"))
    sifted = drop_most_unlisted(df, keys, "k")
    assert 1_000 <= sifted.count() < 1_100
    listed = [(r.k, r.id) for r in restrict_to_keys(df, keys, "k").collect()]
    assert sorted(i for _, i in listed) == list(range(-5_000, 5_000, 10)) and None not in [k for k, _ in listed]


def test_keys_of_another_type_still_match(spark):
    df = spark.createDataFrame([(1,), (2,)], "k int")
    assert [r.k for r in restrict_to_keys(df, spark.createDataFrame([(2,)], "k bigint"), "k").collect()] == [2]
