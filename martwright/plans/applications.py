"""Loan applications across all their sources, and tests of the lookups that the lending reports make."""

from __future__ import annotations

from functools import reduce
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.operators.components import connected_components
from martwright.operators.relational import per_key
from martwright.operators.windows import latest_per_key
from martwright.plans.lending import DEVIATION_STATUS, deviation_status_and_level

DETAILS = ("remarks", "documents", "holds", "deviations", "personal_references")


def master(masters: DataFrame, name: str) -> DataFrame:
    """The rows of one master in the table that holds all small masters."""
    return masters.where(F.col("szmaster") == name)


def application_dossier(remarks: DataFrame, scans: DataFrame, holds: DataFrame, deviations: DataFrame,
                        references: DataFrame, proposals: DataFrame, enquiries: DataFrame,
                        customer_details: DataFrame) -> DataFrame:
    """One row per application number found in any detail table, with figures from every source.

    Repeated detail rows count once. Each source is summed up per application
    first and the sums are stacked, so no source multiplies another's figures
    and a large application is a few rows when they meet.
    """
    def details(rows: DataFrame, key: str, name: str, *figures: Column) -> DataFrame:
        return (rows.where(F.col(key).isNotNull()).distinct().groupBy(F.col(key).alias("propno"))
                .agg(F.count(F.lit(1)).alias(name), *figures))

    open_amount = F.sum(F.when(~F.col("creleasedyn").eqNullSafe("Y"), F.col("fholdamount")))
    rejected = F.count_if(F.col("deviation_status") == DEVIATION_STATUS["N"])
    parts = [
        details(remarks, "sz_application_no", "remarks"),
        details(scans, "sz_application_no", "documents"),
        details(holds, "szloanapplnno", "holds", open_amount.alias("unreleased_amount")),
        details(deviation_status_and_level(deviations), "sz_application_no", "deviations",
                rejected.alias("rejected_deviations"), F.max("deviation_level").alias("highest_level")),
        details(references, "sz_application_no", "personal_references"),
        enquiries.groupBy(F.col("enquiry_no").alias("propno")).agg(F.max("enquiry_completed_date").alias("last_enquiry")),
        customer_details.where("source_from = 'DIYA'").select("propno", F.lit(True).alias("digital")).distinct(),
        proposals.select("propno", F.lit(True).alias("listed")).distinct(),
    ]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    total = lambda name: F.coalesce(F.sum(name), F.lit(0)).alias(name)
    return (stacked.groupBy("propno").agg(
        *map(total, DETAILS), F.coalesce(F.sum("unreleased_amount"), F.lit(0)).cast("decimal(28,2)").alias("unreleased_amount"),
        total("rejected_deviations"), F.max("highest_level").alias("highest_level"), F.max("last_enquiry").alias("last_enquiry"),
        *[F.coalesce(F.max(c), F.lit(False)).alias(c) for c in ("digital", "listed")])
        .where(reduce(Column.__add__, map(F.col, DETAILS)) > 0))


def check_lookup(name: str, details: DataFrame, keys: Sequence[Column], found_in: DataFrame,
                 master_keys: Sequence[Column]) -> DataFrame:
    """How many detail rows have no key, no master row, exactly one, or several that multiply them.

    Both sides are counted per key before they are joined.
    """
    n = range(len(keys))
    rows = details.groupBy(*[k.alias(f"k{i}") for i, k in enumerate(keys)]).agg(F.count(F.lit(1)).alias("n"))
    known = found_in.groupBy(*[k.alias(f"m{i}") for i, k in enumerate(master_keys)]).agg(F.count(F.lit(1)).alias("found"))
    joined = rows.join(known, [F.col(f"k{i}") == F.col(f"m{i}") for i in n], "left")
    missing = reduce(Column.__or__, [F.col(f"k{i}").isNull() for i in n])
    count = lambda when: F.coalesce(F.sum(F.when(when, F.col("n"))), F.lit(0))
    return joined.agg(count(missing).alias("null_keys"), count(~missing & F.col("found").isNull()).alias("unmatched"),
                      count(F.col("found") == 1).alias("matched_once"), count(F.col("found") > 1).alias("multiplied")) \
        .select(F.lit(name).alias("lookup"), "*")


def lending_lookup_tests(holds: DataFrame, deviations: DataFrame, references: DataFrame, addresses: DataFrame,
                         reasons: DataFrame, towns: DataFrame, masters: DataFrame) -> DataFrame:
    """:func:`check_lookup` for each master lookup of the lending reports; places are matched with newest versions."""
    cols = lambda *names: [F.col(n) for n in names]
    newest = lambda name: latest_per_key(master(masters, name), ["szgroup", "szcode"], "dtuserdatetime", ["szdesc"])
    town = latest_per_key(towns, ["szstatecode", "sztalukcode", "sztowncode"], "dtuserdatetime", ["sztowndesc"])
    approver = F.coalesce("sz_approval_userid", "sz_userid")
    return reduce(DataFrame.unionByName, [
        check_lookup("hold_reason", holds, cols("szreasoncode"), reasons, cols("sz_reason_code")),
        check_lookup("deviation_reason", deviations, cols("sz_reason_code"), reasons, cols("sz_reason_code")),
        check_lookup("deviation", deviations, cols("sz_user_deviation_code"), master(masters, "DEVIATION"), cols("szcode")),
        check_lookup("apporved_by", deviations, cols("sz_approval_userid"), master(masters, "USER"), cols("szcode")),
        check_lookup("approval_designation", deviations, [approver], master(masters, "EMPLOYEE"), [F.ltrim("szcode", F.lit("0"))]),
        check_lookup("address", references, cols("i_address_sr_no"), addresses, cols("i_address_sr_no")),
        check_lookup("city", addresses, cols("sz_state", "sz_city"), newest("CITY"), cols("szgroup", "szcode")),
        check_lookup("taluk", addresses, cols("sz_state", "sz_talukcode"), newest("TALUK"), cols("szgroup", "szcode")),
        check_lookup("town", addresses, cols("sz_talukcode", "sz_towncode"), town, cols("sztalukcode", "sztowncode")),
    ])


def linked_applications(references: DataFrame, addresses: DataFrame, work: str) -> DataFrame:
    """Groups of applications whose references share an address number or mobile number, however long the chain.

    One row per application: ``propno``, ``group_id`` (the group's smallest application number) and
    ``applications`` in the group. A mobile number of 0 links nobody. Applications are linked to
    contacts and not to each other, so that a contact shared by many gives one link for each.
    Intermediate tables go to the folder ``work``.
    """
    # Contacts sort after all applications: a component is named by its smallest application.
    node = lambda kind, c: F.concat(F.lit(f"{kind}:"), F.col(c).cast("string"))
    known = references.where("sz_application_no IS NOT NULL").select(node("1", "sz_application_no").alias("a"), "i_address_sr_no").distinct()
    by_address = known.where("i_address_sr_no IS NOT NULL").select("a", node("2", "i_address_sr_no").alias("b"))
    by_mobile = addresses.where("i_address_sr_no IS NOT NULL AND i_mobileno <> 0").select(
        node("2", "i_address_sr_no").alias("a"), node("3", "i_mobileno").alias("b"))
    groups = connected_components(by_address.unionByName(by_mobile), work)
    every = known.select(F.col("a").alias("id")).distinct().join(groups, "id", "left").select(
        "id", F.coalesce("component", "id").alias("component"))
    sizes = per_key(every, ["component"], F.count(F.lit(1)).alias("applications"))
    number = lambda c: F.substring(c, 3, 2**31 - 1)
    return every.join(sizes, "component").select(number("id").alias("propno"), number("component").alias("group_id"), "applications")
