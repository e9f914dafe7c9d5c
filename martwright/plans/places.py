"""Names of places as they were at a given time, from masters that hold several versions of each."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions import run_timestamp
from martwright.operators.relational import broadcast_if_small, per_key

FIRST, LAST = "0001-01-01 00:00:00", "9999-12-31 00:00:00"


def valid_periods(versions: DataFrame, keys: Sequence[str], time: str, name: str) -> DataFrame:
    """The versions of each key with the period ``[_from, _until)`` in which each is the newest.

    A version without a time is older than all others. Of several with one time the smallest name counts.
    """
    start = F.coalesce(F.col(time), run_timestamp(FIRST)).alias("_from")
    once = versions.groupBy(*keys, start).agg(F.min(name).alias("_name"))
    return once.withColumn("_until", F.lead("_from", 1).over(Window.partitionBy(*keys).orderBy("_from")))


def name_at(rows: DataFrame, periods: DataFrame, pairs: Sequence[tuple[str, str]], at: str, alias: str) -> DataFrame:
    """Left lookup of the name valid at the time ``at``; a missing time takes the newest, a missing name is ``''``.

    ``pairs`` are ``(column of rows, column of periods)``. Equal keys join first, so that only the
    few versions of one place are compared by time. Each matching key gives a row.
    """
    known = periods.select(*[F.col(k).alias(f"_k{i}") for i, (_, k) in enumerate(pairs)], "_from", "_until", "_name")
    moment = F.coalesce(F.col(at), run_timestamp(LAST))
    matches = [F.col(c) == F.col(f"_k{i}") for i, (c, _) in enumerate(pairs)]
    joined = rows.join(broadcast_if_small(known), [
        *matches, moment >= F.col("_from"), F.col("_until").isNull() | (moment < F.col("_until"))], "left")
    return joined.select(*rows.columns, F.coalesce("_name", F.lit("")).alias(alias))


def reference_places_at_enquiry(references: DataFrame, addresses: DataFrame, enquiries: DataFrame, cities: DataFrame,
                                taluks: DataFrame, towns: DataFrame) -> DataFrame:
    """City, taluk and town of each personal reference, as they were named when the application's last enquiry was completed.

    One row per reference and address row with its number; towns are looked up in any state, so that one can give several rows.
    """
    last = per_key(enquiries, ["enquiry_no"], F.max("enquiry_completed_date").alias("enquired_at"))
    rows = (references.select("sz_application_no", "sz_ref_type", "i_srl_no", "i_address_sr_no")
            .join(addresses.select("i_address_sr_no", "sz_state", "sz_city", "sz_talukcode", "sz_towncode"), "i_address_sr_no")
            .join(last, F.col("sz_application_no") == F.col("enquiry_no"), "left"))
    time = "dtuserdatetime"
    rows = name_at(rows, valid_periods(cities, ["szstatecode", "szcitycode"], time, "szdesc"),
                   [("sz_state", "szstatecode"), ("sz_city", "szcitycode")], "enquired_at", "city")
    rows = name_at(rows, valid_periods(taluks, ["szstatecode", "sztalukcode"], time, "sztalukdesc"),
                   [("sz_state", "szstatecode"), ("sz_talukcode", "sztalukcode")], "enquired_at", "taluk")
    rows = name_at(rows, valid_periods(towns, ["szstatecode", "sztalukcode", "sztowncode"], time, "sztowndesc"),
                   [("sz_talukcode", "sztalukcode"), ("sz_towncode", "sztowncode")], "enquired_at", "town")
    return rows.select("sz_application_no", "sz_ref_type", "i_srl_no", "i_address_sr_no", "enquired_at", "city", "taluk", "town")
