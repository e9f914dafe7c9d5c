"""Reports in key buckets: what a refresh rewrites, and that other rows stay."""

from martwright.jobs.lending_days import DEFERRAL_DAYS_SQL, deferral_days_job
from martwright.sources.buckets import BucketedReport
from tests.oracle import assert_same_rows


def test_a_refresh_writes_only_its_buckets(spark, tmp_path):
    report = BucketedReport(spark, str(tmp_path), "r", "k string, v int", "k", buckets=16)
    rows = lambda data: spark.createDataFrame(data, "k string, v int")
    keys = lambda *names: spark.createDataFrame([(n,) for n in names], "k string")
    assert report.read().count() == 0
    first = [(f"a{i}", i) for i in range(200)] + [(None, 1), (None, None)]
    assert report.publish(rows(first + first[:9])) == 1
    assert sorted(map(tuple, report.read().collect()), key=str) == sorted(first, key=str)
    # a5 gets new rows, a6 loses its row, a7 is not listed, and the key without a value changes nothing.
    assert report.replace(keys("a5", "a6", "a5", None), rows([("a5", -1), ("a5", -1), ("a5", -2), ("a7", -3)])) == 2
    expected = [r for r in first if r[0] not in ("a5", "a6")] + [("a5", -1), ("a5", -2)]
    assert sorted(map(tuple, report.read().collect()), key=str) == sorted(expected, key=str)
    before, after = [r["buckets"] for r in report.versions().orderBy("version").collect()]
    assert len(before) == 16 and 1 <= sum(after.get(b) != folder for b, folder in before.items()) <= 2


def test_a_failed_refresh_changes_nothing(spark, tmp_path):
    report = BucketedReport(spark, str(tmp_path), "r", "k string, v int", "k", buckets=4)
    report.publish(spark.createDataFrame([("a", 1)], "k string, v int"))
    bad = spark.createDataFrame([("a", 0)], "k string, v int").selectExpr("k", "int(1 / v) AS v")
    try:
        report.replace(spark.createDataFrame([("a",)], "k string"), bad)
        raise AssertionError("division by zero must end the refresh")
    except Exception as err:
        assert "DIVIDE_BY_ZERO" in str(err)
    assert [tuple(r) for r in report.read().collect()] == [("a", 1)]


def test_last_key_of_a_bucket_can_go(spark, tmp_path):
    report = BucketedReport(spark, str(tmp_path), "r", "k string, v int", "k", buckets=4)
    report.publish(spark.createDataFrame([("a", 1)], "k string, v int"))
    report.replace(spark.createDataFrame([("a",)], "k string"), spark.createDataFrame([], "k string, v int"))
    assert report.read().count() == 0


def test_daily_refreshes_match_sql(spark, sf01, odd):
    for folder in (sf01, odd):
        assert assert_same_rows(deferral_days_job(spark, folder), DEFERRAL_DAYS_SQL, folder) > 0
