"""Streaming lending jobs: prospect keys from arriving enquiries, and hold upserts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martwright.functions import run_timestamp
from martwright.operators.refresh import DIGITAL_CHANNEL, replace_by_key
from martwright.operators.relational import filter_current_month, restrict_to_keys
from martwright.plans import lending
from martwright.sources.buckets import BucketedReport
from martwright.sources.snapshots import SnapshotStore
from martwright.streaming.changelog import KeyedChangelog, append_sink_rows
from martwright.streaming.retail import DEFAULT_TRIGGER


def maintain_prospect_keys(enquiries: DataFrame, customers: DataFrame, as_of: datetime, state_dir: str,
                           channel: str = DIGITAL_CHANNEL, trigger: dict | None = None) -> StreamingQuery:
    """Append this month's prospect numbers as enquiries arrive (file sink, exactly-once).

    The customer-channel table is static for the query's lifetime, so the
    NOT IN rule is settled once at start: a NULL number among the channel's
    customers means no prospects at all; an empty list keeps every enquiry;
    otherwise each enquiry is matched with a stream-static anti-join.
    """
    excluded = customers.where(F.col("source_from") == F.lit(channel)).select(F.col("propno").alias("_excluded"))
    counts = excluded.agg(F.count(F.lit(1)).alias("n"), F.count("_excluded").alias("nn")).collect()[0]
    month = filter_current_month(enquiries.select("enquiry_no", "enquiry_completed_date"),
                                 "enquiry_completed_date", as_of)
    if counts["n"] == 0:
        kept = month
    elif counts["nn"] < counts["n"]:
        kept = month.where(F.lit(False))
    else:
        kept = month.join(excluded, month["enquiry_no"] == excluded["_excluded"], "left_anti") \
            .where(F.col("enquiry_no").isNotNull())
    rows = kept.select(F.col("enquiry_no").alias("propno"))
    return (rows.writeStream.queryName(f"prospects_{abs(hash(state_dir))}").format("parquet")
            .option("path", f"{state_dir}/prospects").option("checkpointLocation", f"{state_dir}/checkpoints/prospects")
            .trigger(**(trigger or DEFAULT_TRIGGER)).start())


def current_prospect_keys(spark: SparkSession, state_dir: str) -> DataFrame:
    """Prospect numbers appended so far."""
    return append_sink_rows(spark, f"{state_dir}/prospects", "propno string")


WAIT = "INTERVAL 30 DAYS"


def maintain_enquiry_documents(enquiries: DataFrame, scans: DataFrame, state_dir: str,
                               trigger: dict | None = None) -> list[StreamingQuery]:
    """Keep the times of completed enquiries and of dated documents as both arrive (file sinks, exactly-once).

    A document can arrive long before or after its enquiry and still counts by its date, so no watermark drops rows.
    """
    parts = {"enquiries": enquiries.select("enquiry_no", "enquiry_completed_date").where("enquiry_completed_date IS NOT NULL"),
             "documents": scans.select("sz_application_no", "dt_doc_date").where("sz_application_no IS NOT NULL AND dt_doc_date IS NOT NULL")}
    return [rows.writeStream.queryName(f"{name}_{abs(hash(state_dir))}").format("parquet").option("path", f"{state_dir}/{name}")
            .option("checkpointLocation", f"{state_dir}/checkpoints/{name}").trigger(**(trigger or DEFAULT_TRIGGER)).start()
            for name, rows in parts.items()]


def enquiries_without_documents(spark: SparkSession, state_dir: str, as_of: datetime) -> DataFrame:
    """Enquiries whose 30 days after completion are over at ``as_of`` without a document dated within them.

    One row per distinct enquiry and completion time, with ``due_at``.
    """
    enquiries = append_sink_rows(spark, f"{state_dir}/enquiries", "enquiry_no string, enquiry_completed_date timestamp_ntz")
    documents = append_sink_rows(spark, f"{state_dir}/documents", "sz_application_no string, dt_doc_date timestamp_ntz")
    due = enquiries.distinct().withColumn("due_at", F.expr(f"enquiry_completed_date + {WAIT}")).where(F.col("due_at") <= run_timestamp(as_of))
    return due.join(documents.distinct(), (F.col("enquiry_no") == F.col("sz_application_no"))
                    & F.col("dt_doc_date").between(F.col("enquiry_completed_date"), F.col("due_at")), "left_anti")


def upsert_deferral_stream(holds: DataFrame, reasons: DataFrame, conditions: DataFrame, proposals: DataFrame | None,
                           store: SnapshotStore | BucketedReport, as_of: datetime, checkpoint: str,
                           report: str = "tbl_trn_deferral", trigger: dict | None = None) -> StreamingQuery:
    """Upsert arriving payment holds into the published deferral snapshot, by application.

    An application's holds may arrive in any number of batches: all arrived
    holds are kept beside the checkpoint, and the report rows of each
    application in a batch are rebuilt from all of its holds. They replace its
    published rows; a new snapshot version is published per batch, which writes
    the whole report, or with a :class:`BucketedReport` as ``store`` only the
    buckets of the batch's applications. With ``proposals`` only listed
    applications are updated. Holds without an application number change
    nothing. A batch replayed after a crash counts once and re-applies the same
    replacement, so a restart neither loses nor repeats an update.
    """
    arrived = KeyedChangelog(f"{checkpoint.rstrip('/')}-arrived", ["szloanapplnno"], holds.schema)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        arrived.write_batch(batch, batch_id)
        touched = batch.where(F.col("szloanapplnno").isNotNull())
        touched = touched if proposals is None else restrict_to_keys(touched, proposals, "szloanapplnno")
        keys = touched.select(F.col("szloanapplnno").alias("propno")).distinct().persist()
        known = arrived.updates(batch.sparkSession).drop("batch")
        fresh = lending.deferral_rows(known, reasons, conditions, keys, as_of)
        if isinstance(store, BucketedReport):
            store.replace(keys, fresh)
        else:
            store.refresh(report, lending.DEFERRAL_SCHEMA, lambda prior: replace_by_key(prior, fresh, keys, "propno"))
        keys.unpersist()

    return (holds.writeStream.queryName(f"deferral_upsert_{abs(hash(checkpoint))}").foreachBatch(upsert)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or DEFAULT_TRIGGER)).start())
