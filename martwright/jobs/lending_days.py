"""Daily refreshes of the deferral report, between two monthly runs."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.jobs.lending_months import DEFERRAL_ROWS_SQL, MASTER_CONDITIONS, lending_sources
from martwright.plans import lending
from martwright.session import fresh_dir
from martwright.sources.buckets import BucketedReport

FIRST_RUN = datetime(2024, 2, 12, 12)
DAYS = 3

DEFERRAL_DAYS_SQL = f"""
SELECT DISTINCT r.* REPLACE (coalesce(k.stamp, r.update_on) AS update_on)
FROM ({DEFERRAL_ROWS_SQL.format(stamp=FIRST_RUN, conditions=MASTER_CONDITIONS)}) r
LEFT JOIN (SELECT enquiry_no, max(date_trunc('day', enquiry_completed_date)) + INTERVAL 12 HOUR AS stamp
           FROM on_tbl_trn_qde_sourcing_det
           WHERE enquiry_completed_date >= TIMESTAMP '2024-02-13' AND enquiry_completed_date < TIMESTAMP '2024-02-16'
           GROUP BY enquiry_no) k ON k.enquiry_no = r.propno
"""


def refresh_day(report: BucketedReport, src: lending.LendingSources, as_of: datetime) -> int:
    """Rebuild the deferral rows of applications with an enquiry completed on ``as_of``'s day; returns the version."""
    day = F.lit(as_of.date())
    keys = src.enquiries.where((F.col("enquiry_completed_date") >= day) & (F.col("enquiry_completed_date") < F.date_add(day, 1))) \
        .select(F.col("enquiry_no").alias("propno")).distinct()
    return report.replace(keys, lending.deferral_rows(src.holds, src.reasons, src.conditions, keys, as_of))


def deferral_days_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deferral report after a full build and three daily refreshes; ``update_on`` tells when a row was built."""
    src = lending_sources(spark, data_dir)
    report = BucketedReport(spark, fresh_dir(spark, "deferral-days"), "tbl_trn_deferral", lending.DEFERRAL_SCHEMA, "propno")
    report.publish(lending.deferral_rows(src.holds, src.reasons, src.conditions, None, FIRST_RUN))
    for k in range(1, DAYS + 1):
        refresh_day(report, src, FIRST_RUN + timedelta(days=k))
    return report.read()
