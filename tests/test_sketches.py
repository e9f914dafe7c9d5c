"""Key sketches against exact counts, also beyond the number of keys that they hold exactly."""

from pyspark.sql import functions as F

from martwright.jobs.retail import approx_duplicate_key_check_job
from martwright.operators.sketches import KeyHistory, orphan_shares
from tests.oracle import duckdb_rows


def test_many_keys_stay_within_the_stated_errors(spark):
    children = spark.range(600_000).select((F.col("id") % 300_000).alias("parent_id"))
    parents = spark.range(240_000).select("id")
    row = orphan_shares({"c": children, "p": parents}, [("c", "parent_id", "p", "id")]).first()
    assert abs(row["keys"] - 300_000) <= 0.02 * 300_000
    assert abs(row["orphan_share"] - 0.2) <= 0.01


def test_no_keys(spark):
    none = spark.createDataFrame([(None,), (None,)], "k bigint")
    row = orphan_shares({"c": none, "p": none.limit(0)}, [("c", "k", "p", "k")]).first()
    assert (row["keys"], row["orphan_keys"], row["orphan_share"]) == (0, 0, None)


def test_loads_add_up_and_count_once(spark, tmp_path):
    history = KeyHistory(spark, str(tmp_path / "keys"), ["k"])
    assert history.months().count() == 0
    day = lambda rows: spark.createDataFrame(rows, "k bigint, d string").withColumn("d", F.to_date("d"))
    history.add("monday", day([(1, "2024-01-30"), (2, "2024-01-31"), (2, "2024-01-31"), (9, None)]), "d")
    late = day([(3, "2024-01-31"), (1, "2024-02-01"), (4, "2024-02-01"), (None, "2024-02-02")])
    history.add("tuesday", late, "d")
    history.add("tuesday", late, "d")  # the run was repeated
    rows = [(str(r.month), r.rows, r.k_count, r.k_to_date) for r in history.months().orderBy("month").collect()]
    assert rows == [("None", 1, 1, 1), ("2024-01-01", 4, 3, 4), ("2024-02-01", 3, 2, 5)]


def test_key_estimates_are_within_two_percent(spark, sf01):
    found = {(r.table_name, r.column_name): (r.rows, r.approx_distinct) for r in approx_duplicate_key_check_job(spark, sf01).collect()}
    assert len(found) == 5
    for (table, column), (rows, estimate) in found.items():
        _, [(exact_rows, exact)] = duckdb_rows(f"SELECT count(*), count(DISTINCT {column}) FROM {table}", sf01, [table])
        assert rows == exact_rows and abs(estimate - exact) <= 0.02 * exact
