"""Lending reports: five loan-application reports refreshed by key each month.

Each report rebuilds the rows of the applications selected for this run --
the proposal list, then this month's prospects -- and carries every other
row of the previous snapshot forward (see :mod:`martwright.operators.refresh`).
Where both passes build the same projection, the two passes collapse into
one pass over the union of their keys, which is the same result with one scan
of the detail table instead of two.

Detail tables are restricted to the selected keys with semi-joins before any
lookup, so lookups only touch selected rows. Lookup masters (reasons, towns,
users, employees, conditions) are broadcast after a size check.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions import (decode_values, full_name, normalize_numeric_id, number_to_text,
                                  run_timestamp, text_prefix, text_to_int)
from martwright.operators.refresh import changes_by_key, layered_refresh, prospect_keys, replace_by_key
from martwright.operators.relational import (anti_join, broadcast_all_if_small, broadcast_if_small, conform_types,
                                             count_matches, drop_most_unlisted, join_theta_left, lookup_composite, lookup_typed_code,
                                             per_key, project_rename, restrict_to_keys, self_join_composite,
                                             small_frames)
from martwright.operators.windows import global_sequence, latest_per_key
from martwright.sources.snapshots import SnapshotStore

# Published report schemas (column names keep their historic spellings so
# that earlier snapshots line up).
REMARKS_SCHEMA = (
    "propno string, notifaction_id decimal(38,6), reasoncode string, doc_remarks string, "
    "decision string, userid string, activity_code string, reason_type string, srno decimal(38,6)")
SCANNING_SCHEMA = (
    "propno string, notification_id bigint, doc_req_srno int, current_stage_code string, "
    "doc_code string, doc_desc string, doc_status string, scan_yn string, doc_date timestamp_ntz, "
    "verfiy_status string, verfiy_results string, verfiy_remarks string, pst_verfiy_status string, "
    "pst_verfiy_results string, pst_verfiy_remarks string, pre_sanction_rcu_yn string, "
    "pre_reroute_yn string, pos_reroute_yn string, verified_by string")
DEFERRAL_SCHEMA = (
    "propno string, sl_no int, document_name string, hold_reason string, hold_percent int, "
    "hold_amount decimal(18,2), hold_release_status string, hold_released_date timestamp_ntz, "
    "update_on timestamp_ntz")
DEVIATION_SCHEMA = (
    "propno string, activity_id int, slno int, deviation_flag string, deviation_code string, "
    "deviation string, reason_code string, reason string, mitigant_status string, deviation_level int, "
    "apporved_by string, deviation_status string, appr_reason string, app_remarks string, "
    "update_by string, updated_on timestamp_ntz, approval_userid string, approval_designation string")
REFERENCE_SCHEMA = (
    "propno string, ref_type string, slno bigint, ref_name string, relation string, address1 string, "
    "address2 string, address3 string, landmark string, state string, city string, taluk string, "
    "town string, pincode string, contact1 string, contact2 string, mobile1 string, email string, "
    "email2 string, update_on timestamp_ntz")

# Snapshot name of each report.
REPORTS = {
    "tbl_trn_document_remarks": REMARKS_SCHEMA,
    "tbl_trn_document_scaning": SCANNING_SCHEMA,
    "tbl_trn_deferral": DEFERRAL_SCHEMA,
    "tbl_trn_deviation": DEVIATION_SCHEMA,
    "tbl_trn_bureau_customer_referance": REFERENCE_SCHEMA,
}

# Declared widths and types of the document-remarks report: (column, source, type).
REMARKS_TYPES = (
    ("propno", "sz_application_no", "varchar(80)"),
    ("notifaction_id", "i_notification_id", "decimal(38,6)"),
    ("reasoncode", "sz_reasoncode", "varchar(80)"),
    ("doc_remarks", "sz_doc_remarks", "varchar(8000)"),
    ("decision", "sz_rcudec", "varchar(2)"),
    ("userid", "sz_userid", "varchar(60)"),
    ("activity_code", "sz_activity_code", "varchar(80)"),
    ("reason_type", "sz_reason_type", "varchar(80)"),
    ("srno", "i_srno", "decimal(38,6)"),
)

# Status text of the deviation authorisation flag.
DEVIATION_STATUS = {"Y": "Authorized", "N": "Unauthorized/Rejected"}

# The general-condition entry that names a hold's document.
HOLD_DOCUMENT_SYSTEM = "001"
HOLD_DOCUMENT_CONDITION = "HOLDPAYMENTDOCUMENT"

SCAN_SOURCE_COLUMNS = (
    "sz_application_no", "i_notification_id", "i_doc_req_srno", "sz_current_stage_code", "sz_doc_code",
    "sz_doc_desc", "sz_doc_status", "c_scan_yn", "dt_doc_date", "sz_verfiy_status", "sz_verfiy_results",
    "sz_verfiy_remarks", "sz_pst_verfiy_status", "sz_pst_verfiy_results", "sz_pst_verfiy_remarks",
    "c_pre_sanction_rcu_yn", "c_pre_reroute_yn", "c_pos_reroute_yn", "sz_verified_by")


def _strip_prefix(name: str) -> str:
    for prefix in ("sz_", "dt_", "i_", "c_"):
        if name.startswith(prefix):
            return name[len(prefix):]
    return name


SCAN_MAPPING = tuple([("sz_application_no", "propno")] +
                     [(c, _strip_prefix(c)) for c in SCAN_SOURCE_COLUMNS[1:]])


def _keys(*lists: DataFrame) -> DataFrame:
    """Key lists one after the other. They keep their repeats: a distinct list just before a join would
    bind a hot application to one task."""
    return reduce(DataFrame.unionByName, [df.select("propno") for df in lists])


# -- document remarks ---------------------------------------------------------

def conform_remarks(remarks: DataFrame) -> DataFrame:
    """Document-remark rows in the report's declared widths and numeric types."""
    return conform_types(remarks, REMARKS_TYPES)


def document_remarks_report(remarks: DataFrame, proposals: DataFrame, prior: DataFrame) -> DataFrame:
    """Rebuild the rows of listed applications and carry every other prior row.

    The key match uses the application number before it is cut to width.
    """
    keys = _keys(proposals)
    fresh = conform_remarks(restrict_to_keys(remarks, keys, "sz_application_no"))
    return replace_by_key(prior, fresh, keys, "propno")


# -- document scanning --------------------------------------------------------

def scan_rows(scans: DataFrame, keys: DataFrame) -> DataFrame:
    """Scan rows of the given applications, renamed to the report's columns."""
    return project_rename(restrict_to_keys(scans, keys, "sz_application_no"), SCAN_MAPPING)


def document_scanning_report(scans: DataFrame, proposal_keys: DataFrame, prospects: DataFrame,
                             prior: DataFrame) -> DataFrame:
    """Two-pass refresh (proposals, then prospects) of the document-scanning report.

    Both passes project the same rows, so they run as one pass over the union of keys.
    """
    keys = _keys(proposal_keys, prospects)
    return replace_by_key(prior, scan_rows(scans, keys), keys, "propno")


# -- deferral (payment holds) -------------------------------------------------

def hold_reason(holds: DataFrame, reasons: DataFrame, checked: bool = False) -> DataFrame:
    """Attach ``hold_reason``: the description of a matching reason of type ``HP``.

    The type is tested after the join, so a code with several types gives
    several rows, at most one of them with a reason. ``checked`` means the
    caller has already size-checked (and hinted) the reason master.
    """
    return lookup_typed_code(holds, reasons if checked else broadcast_if_small(reasons),
                             ("szreasoncode", "sz_reason_code"),
                             "sz_reason_type_code", "sz_reason_desc", {"hold_reason": "HP"})


def hold_document(holds: DataFrame, conditions: DataFrame, by_code: bool = False,
                  conditions_small: bool | None = None) -> DataFrame:
    """Attach ``document_name`` from the general-condition master.

    By default the master is consulted only when a hold's document code
    equals its own application number, and then every master row pairs with
    the hold. ``by_code`` instead matches the document code to the master's
    ``doc_code``. Either way the name is the description of an entry of
    system ``001`` and condition ``HOLDPAYMENTDOCUMENT``, else NULL.
    ``conditions_small`` is the outcome of a size check the caller already ran.
    """
    gc = conditions.select(F.col("szsystemname").alias("_gc_system"), F.col("szcondition").alias("_gc_condition"),
                           F.col("szdesc").alias("_gc_desc"),
                           *([F.col("doc_code").alias("_gc_code")] if by_code else []))
    if by_code:
        if conditions_small is None:
            gc = broadcast_if_small(gc)
        elif conditions_small:
            gc = F.broadcast(gc)
        joined = holds.join(gc, holds["szdoccode"] == F.col("_gc_code"), "left")
    else:
        joined = join_theta_left(holds, gc, F.col("szdoccode") == F.col("szloanapplnno"),
                                 dim_is_small=conditions_small)
    name = F.when((F.col("_gc_system") == HOLD_DOCUMENT_SYSTEM) & (F.col("_gc_condition") == HOLD_DOCUMENT_CONDITION),
                  F.col("_gc_desc"))
    return joined.withColumn("document_name", name).drop(*[c for c in joined.columns if c.startswith("_gc_")])


def deferral_rows(holds: DataFrame, reasons: DataFrame, conditions: DataFrame, keys: DataFrame | None,
                  as_of: datetime | None, doc_by_code: bool = False) -> DataFrame:
    """Report rows for the holds of the given applications (all holds when ``keys`` is None)."""
    h = holds if keys is None else restrict_to_keys(holds, keys, "szloanapplnno")
    small = small_frames({"reasons": reasons, "conditions": conditions})
    h = hold_reason(h, F.broadcast(reasons) if small["reasons"] else reasons, checked=True)
    h = hold_document(h, conditions, by_code=doc_by_code, conditions_small=small["conditions"])
    return h.select(
        F.col("szloanapplnno").alias("propno"), F.col("isrno").alias("sl_no"), "document_name", "hold_reason",
        F.col("iholdpercent").alias("hold_percent"), F.col("fholdamount").alias("hold_amount"),
        F.col("creleasedyn").alias("hold_release_status"), F.col("dtreleased").alias("hold_released_date"),
        run_timestamp(as_of).alias("update_on"))


def deferral_report(holds: DataFrame, reasons: DataFrame, conditions: DataFrame, proposal_keys: DataFrame,
                    prospects: DataFrame, prior: DataFrame, as_of: datetime) -> DataFrame:
    """Two-pass refresh of the deferral report; rebuilt rows carry the run time.

    Both passes build identical rows (same projection and run time), so they
    run as one pass over the union of keys.
    """
    keys = _keys(proposal_keys, prospects)
    return replace_by_key(prior, deferral_rows(holds, reasons, conditions, keys, as_of), keys, "propno")


# -- deviation ----------------------------------------------------------------

def approver_designation(deviations: DataFrame, employees: DataFrame, checked: bool = False) -> DataFrame:
    """Attach ``approval_userid`` (approver, else creator) and its ``approval_designation``.

    Employees match on their number read as a number and written back, so
    ``'00123'`` in the master matches user ``'123'``; only the employee side
    is normalised, and an employee number that is no number matches nobody. No match gives ``''``.
    """
    emp = employees.select(normalize_numeric_id("emp_no", strict=False).alias("_emp_key"),
                           F.col("designation").alias("_designation")).where(F.col("_emp_key").isNotNull())
    emp = emp if checked else broadcast_if_small(emp)
    approver = F.coalesce(F.col("sz_approval_userid"), F.col("sz_userid"))
    joined = deviations.withColumn("approval_userid", approver)
    joined = joined.join(emp, joined["approval_userid"] == emp["_emp_key"], "left")
    return (joined.withColumn("approval_designation", F.coalesce(F.col("_designation"), F.lit("")))
            .drop("_emp_key", "_designation"))


def deviation_reasons(deviations: DataFrame, reasons: DataFrame, checked: bool = False) -> DataFrame:
    """Attach rejection (``reason``) and approval (``appr_reason``) reasons, routed by type."""
    return lookup_typed_code(deviations, reasons if checked else broadcast_if_small(reasons),
                             ("sz_reason_code", "sz_reason_code"),
                             "sz_reason_type_code", "sz_reason_desc",
                             {"reason": "DEV_REJ_REASON", "appr_reason": "DEV_APP_REASON"})


def deviation_status_and_level(deviations: DataFrame) -> DataFrame:
    """Decoded authorisation status and the severity read as an integer level."""
    return deviations.withColumns({
        "deviation_status": decode_values("c_user_specified_yn", DEVIATION_STATUS),
        "deviation_level": text_to_int("sz_severity")})


def deviation_masters(deviation_master: DataFrame, users: DataFrame, employees: DataFrame,
                      reasons: DataFrame) -> dict[str, DataFrame]:
    """The deviation report's lookups, size-checked (and hinted) by one job."""
    return broadcast_all_if_small({
              "deviation": deviation_master.select(F.col("sz_deviation_code").alias("_dev_code"),
                                                   F.col("sz_deviation_desc").alias("deviation")),
              "users": users.select(F.col("szuser_code").alias("_user_code"),
                                    F.col("szuser_name").alias("apporved_by")),
              "reasons": reasons, "employees": employees})


def deviation_rows(deviations: DataFrame, masters: dict[str, DataFrame], as_of: datetime | None,
                   prospect: Column | None = None) -> DataFrame:
    """Report rows for deviations; ``masters`` are prepared by :func:`deviation_masters`.

    The flag comes from ``c_status``, and approver and designation are resolved. Rows for
    which ``prospect`` is true take the flag from ``c_user_specified_yn`` instead and
    leave both empty, so no employee is looked up for them.
    """
    m, prospect = masters, F.lit(False) if prospect is None else prospect
    td = deviations.join(m["deviation"], deviations["sz_user_deviation_code"] == m["deviation"]["_dev_code"], "left")
    td = td.join(m["users"], td["sz_approval_userid"] == m["users"]["_user_code"], "left")
    td = td.withColumns({"_prospect": prospect, "deviation_flag": F.when(prospect, F.col("c_user_specified_yn"))
                         .otherwise(F.col("c_status")),
                         "sz_approval_userid": F.when(~prospect, F.col("sz_approval_userid")),
                         "sz_userid": F.when(~prospect, F.col("sz_userid"))})
    td = deviation_status_and_level(deviation_reasons(approver_designation(td, m["employees"], checked=True),
                                                      m["reasons"], checked=True))
    return td.select(
        F.col("sz_application_no").alias("propno"), F.col("i_deviation_srno").alias("activity_id"),
        F.col("deviation_level").alias("slno"), "deviation_flag",
        F.col("sz_user_deviation_code").alias("deviation_code"), "deviation",
        F.col("sz_reason_code").alias("reason_code"), "reason",
        F.col("c_mitigant_met_status").alias("mitigant_status"), "deviation_level", "apporved_by",
        "deviation_status", "appr_reason", F.col("sz_remarks_auth").alias("app_remarks"),
        F.lit("ADMIN").alias("update_by"), run_timestamp(as_of).alias("updated_on"), "approval_userid",
        F.when(~F.col("_prospect"), F.col("approval_designation")).alias("approval_designation"))


def deviation_report(deviations: DataFrame, masters: dict[str, DataFrame], proposal_keys: DataFrame,
                     prospects: DataFrame, prior: DataFrame, as_of: datetime) -> DataFrame:
    """Two-pass refresh of the deviation report, proposals and then prospects.

    The passes build different rows and the second wins, so each listed application is marked with
    whether it is a prospect, and one pass over the deviations builds its rows accordingly.
    """
    k1, k2 = _keys(proposal_keys), _keys(prospects)
    marks = per_key(k1.withColumn("_late", F.lit(False)).unionByName(k2.withColumn("_late", F.lit(True))),
                    ["propno"], F.max("_late").alias("_late"))
    deviations = drop_most_unlisted(deviations, _keys(k1, k2), "sz_application_no")
    listed = deviations.join(marks, deviations["sz_application_no"] == marks["propno"]).select(*deviations.columns, "_late")
    return replace_by_key(prior, deviation_rows(listed, masters, as_of, F.col("_late")), _keys(k1, k2), "propno")


# -- personal references ------------------------------------------------------

def latest_names(cities: DataFrame, taluks: DataFrame, towns: DataFrame,
                 nulls_first: bool = True) -> dict[str, DataFrame]:
    """Newest version of each city, taluk and town (ties: smallest description), size-checked by one job."""
    return broadcast_all_if_small({
        "city": latest_per_key(cities, ["szstatecode", "szcitycode"], "dtuserdatetime", ["szdesc"], nulls_first),
        "taluk": latest_per_key(taluks, ["szstatecode", "sztalukcode"], "dtuserdatetime", ["sztalukdesc"],
                                nulls_first),
        "town": latest_per_key(towns, ["szstatecode", "sztalukcode", "sztowncode"], "dtuserdatetime",
                               ["sztowndesc"], nulls_first)})


REFERENCE_ORDER = ("propno", "ref_type", "ref_name", "relation", "address1", "address2", "landmark",
                   "state", "city", "taluk", "town", "pincode", "contact1", "mobile1", "email")


def reference_rows(references: DataFrame, addresses: DataFrame, cities: DataFrame, taluks: DataFrame,
                   towns: DataFrame, keys: DataFrame, as_of: datetime | None,
                   match_town_state: bool = False, nulls_first: bool = True,
                   names: dict[str, DataFrame] | None = None) -> DataFrame:
    """Numbered report rows for the references of the given applications.

    References of listed applications are joined back to all references on
    (application, type, serial), keeping the multiplicity that join implies,
    then to their address, then to the newest city, taluk and town names.
    Towns match on taluk and town code only unless ``match_town_state``.
    ``slno`` numbers the rows 1..N in the order of the other
    columns. ``names`` are lookups already prepared by :func:`latest_names`.
    """
    comp = ["sz_application_no", "sz_ref_type", "i_srl_no"]
    references = drop_most_unlisted(references, keys.select("propno"), "sz_application_no")
    selected = count_matches(references.select(*comp), keys, ["sz_application_no"], ["propno"])
    ar = self_join_composite(references, selected, comp, times="_times")
    ad = addresses.select("i_address_sr_no", "sz_address_1", "sz_address_2", "sz_landmark", "sz_state", "sz_city",
                          "sz_talukcode", "sz_towncode", "sz_postal_code", "sz_land_line_no", "i_mobileno",
                          "sz_email").withColumnRenamed("i_address_sr_no", "_addr_no")
    rows = ar.join(ad, ar["i_address_sr_no"] == ad["_addr_no"], "inner")
    names = names or latest_names(cities, taluks, towns, nulls_first)
    rows = lookup_composite(rows, names["city"], [("sz_state", "szstatecode"), ("sz_city", "szcitycode")],
                            "szdesc", "city")
    town_pairs = [("sz_talukcode", "sztalukcode"), ("sz_towncode", "sztowncode")]
    if match_town_state:
        town_pairs.insert(0, ("sz_state", "szstatecode"))
    rows = lookup_composite(rows, names["town"], town_pairs, "sztowndesc", "town")
    rows = lookup_composite(rows, names["taluk"],
                            [("sz_state", "szstatecode"), ("sz_talukcode", "sztalukcode")], "sztalukdesc", "taluk")
    null_text = F.lit(None).cast("string")
    shaped = rows.select(
        F.col("sz_application_no").alias("propno"), F.col("sz_ref_type").alias("ref_type"),
        full_name("sz_first_name", "sz_middle_name", "sz_last_name").alias("ref_name"),
        F.col("sz_relationship").alias("relation"), F.col("sz_address_1").alias("address1"),
        F.col("sz_address_2").alias("address2"), null_text.alias("address3"),
        F.col("sz_landmark").alias("landmark"), F.col("sz_state").alias("state"), "city", "taluk", "town",
        text_prefix("sz_postal_code", 6).alias("pincode"), F.col("sz_land_line_no").alias("contact1"),
        null_text.alias("contact2"), number_to_text("i_mobileno", 20).alias("mobile1"),
        F.col("sz_email").alias("email"), null_text.alias("email2"), run_timestamp(as_of).alias("update_on"))
    numbered = global_sequence(shaped, REFERENCE_ORDER, "slno", cache_input=True)
    return numbered.select(*[c.split()[0] for c in REFERENCE_SCHEMA.split(", ")])


def customer_reference_report(references: DataFrame, addresses: DataFrame, cities: DataFrame,
                              taluks: DataFrame, towns: DataFrame, proposal_keys: DataFrame,
                              prospects: DataFrame, prior: DataFrame, as_of: datetime,
                              match_town_state: bool = False,
                              names: dict[str, DataFrame] | None = None) -> DataFrame:
    """Two-pass refresh of the personal-reference report, each pass numbered on its own.

    Prior rows are aligned by column name, so a prior in the published
    (city, taluk, town) layout keeps town and taluk in place. ``names`` are
    lookups already prepared by :func:`latest_names`.
    """
    k1, k2 = _keys(proposal_keys), _keys(prospects)
    names = names or latest_names(cities, taluks, towns)
    n1 = reference_rows(references, addresses, cities, taluks, towns, k1, as_of, match_town_state, names=names)
    n2 = reference_rows(references, addresses, cities, taluks, towns, k2, as_of, match_town_state, names=names)
    return layered_refresh(prior, [(k1, n1), (k2, n2)], "propno")


# -- the monthly run ----------------------------------------------------------

@dataclass
class LendingSources:
    """Inputs of the monthly run. The bureau enquiry and customer tables default
    to the main ones when a system keeps both in one place."""
    proposals: DataFrame
    enquiries: DataFrame
    customer_details: DataFrame
    remarks: DataFrame
    scans: DataFrame
    holds: DataFrame
    deviations: DataFrame
    reasons: DataFrame
    towns: DataFrame
    conditions: DataFrame
    deviation_master: DataFrame
    users: DataFrame
    employees: DataFrame
    references: DataFrame
    addresses: DataFrame
    cities: DataFrame
    taluks: DataFrame
    bureau_enquiries: DataFrame | None = None
    bureau_customer_details: DataFrame | None = None


def split_masters(masters: DataFrame) -> dict[str, DataFrame]:
    """The small masters that one table holds together, each under its own columns, by :class:`LendingSources` name."""
    def one(name: str, **columns: str) -> DataFrame:
        return masters.where(F.col("szmaster") == name).select(*[F.col(c).alias(n) for n, c in columns.items()])

    return {
        "conditions": one("CONDITION", szsystemname="szgroup", szcondition="szcode", szdesc="szdesc"),
        "deviation_master": one("DEVIATION", sz_deviation_code="szcode", sz_deviation_desc="szdesc"),
        "users": one("USER", szuser_code="szcode", szuser_name="szdesc"),
        "employees": one("EMPLOYEE", emp_no="szcode", designation="szdesc"),
        "cities": one("CITY", szstatecode="szgroup", szcitycode="szcode", szdesc="szdesc", dtuserdatetime="dtuserdatetime"),
        "taluks": one("TALUK", szstatecode="szgroup", sztalukcode="szcode", sztalukdesc="szdesc", dtuserdatetime="dtuserdatetime"),
    }


# Short names of the reports in summaries.
REPORT_NAMES = {
    "tbl_trn_document_remarks": "document_remarks", "tbl_trn_document_scaning": "document_scanning",
    "tbl_trn_deferral": "deferral", "tbl_trn_deviation": "deviation",
    "tbl_trn_bureau_customer_referance": "customer_reference",
}


def month_builds(src: LendingSources, as_of: datetime) -> dict[str, tuple[DataFrame, Callable[[DataFrame], DataFrame]]]:
    """For each report, the keys that the month of ``as_of`` rebuilds, and how its rows follow from the prior ones."""
    prospects = prospect_keys(src.enquiries, src.customer_details, as_of)
    bureau = prospect_keys(src.bureau_enquiries or src.enquiries, src.bureau_customer_details or src.customer_details, as_of)
    proposals = _keys(src.proposals)
    masters = deviation_masters(src.deviation_master, src.users, src.employees, src.reasons)
    return {
        "tbl_trn_document_remarks": (proposals, lambda prior: document_remarks_report(src.remarks, proposals, prior)),
        "tbl_trn_document_scaning": (_keys(proposals, prospects), lambda prior: document_scanning_report(
            src.scans, proposals, prospects, prior)),
        "tbl_trn_deferral": (_keys(proposals, prospects), lambda prior: deferral_report(
            src.holds, src.reasons, src.conditions, proposals, prospects, prior, as_of)),
        "tbl_trn_deviation": (_keys(proposals, prospects), lambda prior: deviation_report(
            src.deviations, masters, proposals, prospects, prior, as_of)),
        "tbl_trn_bureau_customer_referance": (_keys(proposals, bureau), lambda prior: customer_reference_report(
            src.references, src.addresses, src.cities, src.taluks, src.towns, proposals, bureau, prior, as_of)),
    }


def lending_month_refresh(store: SnapshotStore, src: LendingSources, as_of: datetime) -> DataFrame:
    """Refresh all five reports against their published snapshots and publish new versions.

    Each report reads its last published version as prior, is rebuilt for
    the proposal list and this month's prospects, and is published as a new version. Returns one
    row per report: ``as_of, report, version, rows, applications`` (distinct ones) and
    ``carried_rows`` (taken over from the prior version: those whose key was not rebuilt).
    """
    parts = []
    for report, (keys, build) in month_builds(src, as_of).items():
        version, published = store.refresh_versioned(report, REPORTS[report], build)
        known = published.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("propno").alias("applications"))
        carried = anti_join(published.select("propno"), keys, "propno").agg(F.count(F.lit(1)).alias("carried_rows"))
        parts.append(known.select(
            run_timestamp(as_of).alias("as_of"), F.lit(REPORT_NAMES[report]).alias("report"),
            F.lit(version).cast("bigint").alias("version"), "rows", "applications", carried.scalar().alias("carried_rows")))
    return reduce(DataFrame.unionByName, parts)


# Columns that differ between two builds of the same row: run stamps, and numbers given anew in each run.
VOLATILE = {"tbl_trn_deferral": ["update_on"], "tbl_trn_deviation": ["updated_on"],
            "tbl_trn_bureau_customer_referance": ["update_on", "slno"]}


def lending_change_log(store: SnapshotStore, src: LendingSources, as_of: datetime) -> DataFrame:
    """What the refresh of ``as_of``'s month changed: the published version of each report against the one before it.

    One row per report and application as :func:`~martwright.operators.refresh.changes_by_key` gives them.
    """
    parts = []
    for report, (keys, _) in month_builds(src, as_of).items():
        version = store.published(report)[0]
        before, after = (store.read_version(report, v, REPORTS[report]).drop(*VOLATILE.get(report, []))
                         for v in (version - 1, version))
        parts.append(changes_by_key(before, after, keys, "propno").select(F.lit(REPORT_NAMES[report]).alias("report"), "*"))
    return reduce(DataFrame.unionByName, parts)
