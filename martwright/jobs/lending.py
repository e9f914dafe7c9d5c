"""Lending jobs: key selection, lookups and typed projections over the loan-origination extracts.

Each job takes ``(spark, data_dir)`` and an optional run time ``as_of``. The
``*_SQL`` constants state in plain SQL what the job beside them returns, for
the run time :data:`REPORT_AS_OF`.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions import month_end, month_start, normalize_numeric_id, truncate_to_day
from martwright.operators.refresh import prospect_keys, refresh_key_set
from martwright.operators.relational import (anti_join, exclude_not_in, filter_current_month,
                                             join_with_multiplicity, restrict_to_keys, self_join_composite)
from martwright.operators.windows import global_sequence, latest_per_key
from martwright.plans import applications, lending, places
from martwright.session import fresh_dir
from martwright.sources.catalog import register_lending_sources
from martwright.sources.tables import read_table, read_tables

# Run time of the monthly refresh the jobs reproduce: February 2024.
REPORT_AS_OF = datetime(2024, 2, 15, 12, 0, 0)


def _prospects(spark: SparkSession, data_dir: str, as_of: datetime, ignore_null_keys: bool = False) -> DataFrame:
    enquiries, customers = read_tables(spark, data_dir, "on_tbl_trn_qde_sourcing_det", "tbl_trn_customer_details")
    return prospect_keys(enquiries, customers, as_of, ignore_null_keys=ignore_null_keys)


PROSPECT_KEYS_SQL = """
SELECT enquiry_no AS propno FROM on_tbl_trn_qde_sourcing_det
WHERE CAST(enquiry_completed_date AS DATE) BETWEEN DATE '2024-02-01' AND DATE '2024-02-29'
  AND enquiry_no NOT IN (SELECT propno FROM tbl_trn_customer_details WHERE source_from = 'DIYA')
"""


def prospect_keys_job(spark: SparkSession, data_dir: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """This month's completed enquiries not from the digital channel (SQL NOT IN rules)."""
    return _prospects(spark, data_dir, as_of)


PROSPECT_KEYS_IGNORE_NULL_SQL = """
SELECT enquiry_no AS propno FROM on_tbl_trn_qde_sourcing_det
WHERE CAST(enquiry_completed_date AS DATE) BETWEEN DATE '2024-02-01' AND DATE '2024-02-29'
  AND enquiry_no NOT IN (SELECT propno FROM tbl_trn_customer_details
                         WHERE source_from = 'DIYA' AND propno IS NOT NULL)
"""


def prospect_keys_ignore_null_job(spark: SparkSession, data_dir: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """As :func:`prospect_keys_job`, but a NULL digital-channel number excludes nothing."""
    return _prospects(spark, data_dir, as_of, ignore_null_keys=True)


CURRENT_MONTH_ENQUIRIES_SQL = """
SELECT enquiry_no, enquiry_completed_date FROM on_tbl_trn_qde_sourcing_det
WHERE CAST(enquiry_completed_date AS DATE) BETWEEN DATE '2024-02-01' AND DATE '2024-02-29'
"""


def current_month_enquiries_job(spark: SparkSession, data_dir: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """Enquiry rows completed on a day of the run's calendar month."""
    enquiries = read_table(spark, data_dir, "on_tbl_trn_qde_sourcing_det")
    return filter_current_month(enquiries, "enquiry_completed_date", as_of)


ENQUIRY_MONTH_BOUNDS_SQL = """
SELECT enquiry_no, CAST(enquiry_completed_date AS DATE) AS completed_day,
       CAST(date_trunc('month', enquiry_completed_date) AS DATE) AS month_start,
       CAST(last_day(enquiry_completed_date) AS DATE) AS month_end
FROM on_tbl_trn_qde_sourcing_det
"""


def enquiry_month_bounds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day, month start and month end of each enquiry's completion time."""
    ts = "enquiry_completed_date"
    return read_table(spark, data_dir, "on_tbl_trn_qde_sourcing_det").select(
        "enquiry_no", truncate_to_day(ts).alias("completed_day"), month_start(ts).alias("month_start"),
        month_end(ts).alias("month_end"))


EXCLUDE_NOT_IN_SQL = """
SELECT * FROM tr_holdpaymentdetails
WHERE szreasoncode NOT IN (SELECT sz_reason_code FROM crm_m_reason WHERE sz_reason_type_code = 'HP')
"""


def exclude_not_in_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holds whose reason code is NOT IN the hold-type reason codes."""
    holds, reasons = read_tables(spark, data_dir, "tr_holdpaymentdetails", "crm_m_reason")
    hp = reasons.where(F.col("sz_reason_type_code") == "HP").select("sz_reason_code")
    return exclude_not_in(holds, "szreasoncode", hp)


CARRY_FORWARD_ROWS_SQL = """
SELECT h.* FROM tr_holdpaymentdetails h
LEFT JOIN (SELECT DISTINCT propno FROM tbl_trn_proposallist) p ON h.szloanapplnno = p.propno
WHERE p.propno IS NULL
"""


def carry_forward_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holds whose application is not in the refresh list (NULL applications kept)."""
    holds, proposals = read_tables(spark, data_dir, "tr_holdpaymentdetails", "tbl_trn_proposallist")
    return anti_join(holds, proposals, "szloanapplnno")


RESTRICT_TO_KEYS_SQL = """
SELECT * FROM tr_holdpaymentdetails h
WHERE EXISTS (SELECT 1 FROM tbl_trn_proposallist p WHERE p.propno = h.szloanapplnno)
"""


def restrict_to_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holds of listed applications, each row once."""
    holds, proposals = read_tables(spark, data_dir, "tr_holdpaymentdetails", "tbl_trn_proposallist")
    return restrict_to_keys(holds, proposals, "szloanapplnno")


PROPOSAL_HOLDS_INNER_SQL = """
SELECT h.* FROM tr_holdpaymentdetails h JOIN tbl_trn_proposallist p ON h.szloanapplnno = p.propno
"""


def proposal_holds_inner_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holds paired with each equal proposal-list entry (a key listed k times gives k copies)."""
    holds, proposals = read_tables(spark, data_dir, "tr_holdpaymentdetails", "tbl_trn_proposallist")
    return join_with_multiplicity(holds, proposals, ["szloanapplnno"], ["propno"])


REFRESH_KEY_SET_SQL = """
SELECT propno FROM tbl_trn_proposallist
UNION
SELECT enquiry_no FROM on_tbl_trn_qde_sourcing_det
WHERE CAST(enquiry_completed_date AS DATE) BETWEEN DATE '2024-02-01' AND DATE '2024-02-29'
  AND enquiry_no NOT IN (SELECT propno FROM tbl_trn_customer_details WHERE source_from = 'DIYA')
"""


def refresh_key_set_job(spark: SparkSession, data_dir: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """Distinct application numbers a run refreshes: proposal list plus this month's prospects."""
    proposals = read_table(spark, data_dir, "tbl_trn_proposallist")
    return refresh_key_set(proposals, _prospects(spark, data_dir, as_of))


REMARK_TYPE_CONFORM_SQL = """
SELECT substring(sz_application_no, 1, 80) AS propno,
       CAST(i_notification_id AS DECIMAL(38,6)) AS notifaction_id,
       substring(sz_reasoncode, 1, 80) AS reasoncode, substring(sz_doc_remarks, 1, 8000) AS doc_remarks,
       substring(sz_rcudec, 1, 2) AS decision, substring(sz_userid, 1, 60) AS userid,
       substring(sz_activity_code, 1, 80) AS activity_code, substring(sz_reason_type, 1, 80) AS reason_type,
       CAST(i_srno AS DECIMAL(38,6)) AS srno
FROM t_document_remarks
"""


def remark_type_conform_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document remark in the report's declared widths and types."""
    return lending.conform_remarks(read_table(spark, data_dir, "t_document_remarks"))


HOLD_REASON_LOOKUP_SQL = """
SELECT h.szloanapplnno, h.isrno, h.szreasoncode,
       CASE WHEN r.sz_reason_type_code = 'HP' THEN r.sz_reason_desc END AS hold_reason
FROM tr_holdpaymentdetails h LEFT JOIN crm_m_reason r ON r.sz_reason_code = h.szreasoncode
"""


def hold_reason_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold reason of type HP for each payment hold."""
    holds, reasons = read_tables(spark, data_dir, "tr_holdpaymentdetails", "crm_m_reason")
    return lending.hold_reason(holds.select("szloanapplnno", "isrno", "szreasoncode"), reasons)


DEVIATION_REASON_LOOKUP_SQL = """
SELECT d.sz_application_no, d.i_deviation_srno, d.sz_reason_code,
       CASE WHEN r.sz_reason_type_code = 'DEV_REJ_REASON' THEN r.sz_reason_desc END AS reason,
       CASE WHEN r.sz_reason_type_code = 'DEV_APP_REASON' THEN r.sz_reason_desc END AS appr_reason
FROM t_deviation d LEFT JOIN crm_m_reason r ON r.sz_reason_code = d.sz_reason_code
"""


def deviation_reason_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejection and approval reasons of each deviation, routed by reason type."""
    deviations, reasons = read_tables(spark, data_dir, "t_deviation", "crm_m_reason")
    return lending.deviation_reasons(deviations.select("sz_application_no", "i_deviation_srno", "sz_reason_code"),
                                     reasons)


DEVIATION_SELF_JOIN_SQL = """
WITH s AS (
  SELECT d.sz_application_no, d.i_deviation_srno
  FROM t_deviation d JOIN tbl_trn_proposallist p ON d.sz_application_no = p.propno)
SELECT d.* FROM s JOIN t_deviation d
  ON d.sz_application_no = s.sz_application_no AND d.i_deviation_srno = s.i_deviation_srno
"""


def deviation_self_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deviations of listed applications joined back to all deviations on (application, serial)."""
    deviations, proposals = read_tables(spark, data_dir, "t_deviation", "tbl_trn_proposallist")
    keys = ["sz_application_no", "i_deviation_srno"]
    selected = join_with_multiplicity(deviations.select(*keys), proposals, ["sz_application_no"], ["propno"])
    return self_join_composite(deviations, selected, keys)


DEVIATION_STATUS_AND_LEVEL_SQL = """
SELECT sz_application_no, i_deviation_srno,
       CASE c_user_specified_yn WHEN 'Y' THEN 'Authorized' WHEN 'N' THEN 'Unauthorized/Rejected' END
         AS deviation_status,
       CAST(trim(sz_severity) AS INTEGER) AS deviation_level
FROM t_deviation
"""


def deviation_status_and_level_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded authorisation status and integer severity level of every deviation."""
    deviations = read_table(spark, data_dir, "t_deviation")
    return lending.deviation_status_and_level(deviations).select(
        "sz_application_no", "i_deviation_srno", "deviation_status", "deviation_level")


NORMALIZE_USER_IDS_SQL = """
SELECT DISTINCT sz_userid, CAST(CAST(sz_userid AS DECIMAL(38,0)) AS VARCHAR) AS normalized_userid
FROM t_deviation WHERE sz_userid IS NOT NULL
"""


def normalize_user_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct deviation user id and its form without leading zeros."""
    ids = read_table(spark, data_dir, "t_deviation").select("sz_userid").where(F.col("sz_userid").isNotNull())
    return ids.distinct().select("sz_userid", normalize_numeric_id("sz_userid").alias("normalized_userid"))


LATEST_TOWN_VERSION_SQL = """
SELECT szstatecode, sztalukcode, sztowncode, sztowndesc, dtuserdatetime FROM (
  SELECT *, row_number() OVER (PARTITION BY szstatecode, sztalukcode, sztowncode
                               ORDER BY dtuserdatetime DESC NULLS FIRST, sztowndesc ASC) AS rn
  FROM mst_town) WHERE rn = 1
"""


def latest_town_version_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest version of each town; an undated version counts as newest."""
    towns = read_table(spark, data_dir, "mst_town")
    return latest_per_key(towns, ["szstatecode", "sztalukcode", "sztowncode"], "dtuserdatetime", ["sztowndesc"])


LATEST_TOWN_VERSION_NULLS_LAST_SQL = LATEST_TOWN_VERSION_SQL.replace("DESC NULLS FIRST", "DESC NULLS LAST")


def latest_town_version_nulls_last_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest version of each town; an undated version counts as oldest."""
    towns = read_table(spark, data_dir, "mst_town")
    return latest_per_key(towns, ["szstatecode", "sztalukcode", "sztowncode"], "dtuserdatetime", ["sztowndesc"],
                          nulls_first=False)


DEVIATION_COLUMNS = ("sz_application_no", "i_deviation_srno", "sz_severity", "c_status", "sz_user_deviation_code",
                     "sz_reason_code", "c_mitigant_met_status", "c_user_specified_yn", "sz_remarks_auth",
                     "sz_approval_userid", "sz_userid")

DEVIATION_SERIAL_NUMBERS_SQL = (
    "SELECT row_number() OVER (ORDER BY "
    + ", ".join(f"{c} ASC NULLS FIRST" for c in DEVIATION_COLUMNS)
    + ") AS slno, " + ", ".join(DEVIATION_COLUMNS) + " FROM t_deviation")


def deviation_serial_numbers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every deviation numbered 1..N in (application, serial, other columns) order."""
    return global_sequence(read_table(spark, data_dir, "t_deviation"), DEVIATION_COLUMNS, "slno")


LENDING_SOURCE_INGEST_SQL = """
SELECT 'trn_biusr_rptdb' AS source_group, 'tbl_trn_proposallist' AS table_name, count(*) AS rows FROM tbl_trn_proposallist
UNION ALL SELECT 'trn_onlineusr_apidb', 'on_tbl_trn_qde_sourcing_det', count(*) FROM on_tbl_trn_qde_sourcing_det
UNION ALL SELECT 'trn_biusr_rptdb_ingest', 'tbl_trn_customer_details', count(*) FROM tbl_trn_customer_details
UNION ALL SELECT 'trn_los5_los5db', 't_document_remarks', count(*) FROM t_document_remarks
UNION ALL SELECT 'trn_los5_los5db', 't_document_scaning', count(*) FROM t_document_scaning
UNION ALL SELECT 'trn_los5_los5db', 'tr_holdpaymentdetails', count(*) FROM tr_holdpaymentdetails
UNION ALL SELECT 'trn_los5_los5db', 't_deviation', count(*) FROM t_deviation
UNION ALL SELECT 'trn_los5_los5db', 'crm_m_reason', count(*) FROM crm_m_reason
UNION ALL SELECT 'trn_losnew_lmsdb', 'mst_town', count(*) FROM mst_town
"""


def lending_source_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check and register every lending source by its two-part name; report row counts."""
    return register_lending_sources(spark, data_dir, location_root=fresh_dir(spark, "sources"))


APPLICATION_DOSSIER_SQL = """
WITH r AS (SELECT sz_application_no AS k, count(*) AS n FROM (SELECT DISTINCT * FROM t_document_remarks) GROUP BY 1),
s AS (SELECT sz_application_no AS k, count(*) AS n FROM (SELECT DISTINCT * FROM t_document_scaning) GROUP BY 1),
h AS (SELECT szloanapplnno AS k, count(*) AS n, sum(CASE WHEN creleasedyn IS DISTINCT FROM 'Y' THEN fholdamount END) AS held
      FROM (SELECT DISTINCT * FROM tr_holdpaymentdetails) GROUP BY 1),
d AS (SELECT sz_application_no AS k, count(*) AS n, count(*) FILTER (c_user_specified_yn = 'N') AS rejected,
             max(CAST(trim(sz_severity) AS INTEGER)) AS highest
      FROM (SELECT DISTINCT * FROM t_deviation) GROUP BY 1),
b AS (SELECT sz_application_no AS k, count(*) AS n FROM (SELECT DISTINCT * FROM t_bureau_references) GROUP BY 1),
e AS (SELECT enquiry_no AS k, max(enquiry_completed_date) AS latest FROM on_tbl_trn_qde_sourcing_det GROUP BY 1),
keys AS (SELECT k FROM r UNION SELECT k FROM s UNION SELECT k FROM h UNION SELECT k FROM d UNION SELECT k FROM b)
SELECT keys.k AS propno, coalesce(r.n, 0) AS remarks, coalesce(s.n, 0) AS documents, coalesce(h.n, 0) AS holds,
       coalesce(d.n, 0) AS deviations, coalesce(b.n, 0) AS personal_references,
       CAST(coalesce(h.held, 0) AS DECIMAL(28,2)) AS unreleased_amount, coalesce(d.rejected, 0) AS rejected_deviations,
       d.highest AS highest_level, e.latest AS last_enquiry,
       EXISTS (SELECT 1 FROM tbl_trn_customer_details c WHERE c.propno = keys.k AND c.source_from = 'DIYA') AS digital,
       EXISTS (SELECT 1 FROM tbl_trn_proposallist p WHERE p.propno = keys.k) AS listed
FROM keys LEFT JOIN r ON r.k = keys.k LEFT JOIN s ON s.k = keys.k LEFT JOIN h ON h.k = keys.k LEFT JOIN d ON d.k = keys.k
LEFT JOIN b ON b.k = keys.k LEFT JOIN e ON e.k = keys.k WHERE keys.k IS NOT NULL
"""


def application_dossier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per loan application with figures from all its sources."""
    return applications.application_dossier(*read_tables(
        spark, data_dir, "t_document_remarks", "t_document_scaning", "tr_holdpaymentdetails", "t_deviation",
        "t_bureau_references", "tbl_trn_proposallist", "on_tbl_trn_qde_sourcing_det", "tbl_trn_customer_details"))


_NEWEST = "QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY dtuserdatetime DESC NULLS FIRST, {name}) = 1"
_LOOKUPS = (  # name, details with keys a and b, master with keys a and b
    ("hold_reason", "szreasoncode AS a, '' AS b FROM tr_holdpaymentdetails", "sz_reason_code AS a, '' AS b FROM crm_m_reason"),
    ("deviation_reason", "sz_reason_code AS a, '' AS b FROM t_deviation", "sz_reason_code AS a, '' AS b FROM crm_m_reason"),
    ("deviation", "sz_user_deviation_code AS a, '' AS b FROM t_deviation",
     "szcode AS a, '' AS b FROM lending_masters WHERE szmaster = 'DEVIATION'"),
    ("apporved_by", "sz_approval_userid AS a, '' AS b FROM t_deviation",
     "szcode AS a, '' AS b FROM lending_masters WHERE szmaster = 'USER'"),
    ("approval_designation", "coalesce(sz_approval_userid, sz_userid) AS a, '' AS b FROM t_deviation",
     "ltrim(szcode, '0') AS a, '' AS b FROM lending_masters WHERE szmaster = 'EMPLOYEE'"),
    ("address", "i_address_sr_no AS a, '' AS b FROM t_bureau_references", "i_address_sr_no AS a, '' AS b FROM enquiry_address_details"),
    ("city", "sz_state AS a, sz_city AS b FROM enquiry_address_details",
     "szgroup AS a, szcode AS b FROM lending_masters WHERE szmaster = 'CITY' " + _NEWEST.format(keys="szgroup, szcode", name="szdesc")),
    ("taluk", "sz_state AS a, sz_talukcode AS b FROM enquiry_address_details",
     "szgroup AS a, szcode AS b FROM lending_masters WHERE szmaster = 'TALUK' " + _NEWEST.format(keys="szgroup, szcode", name="szdesc")),
    ("town", "sz_talukcode AS a, sz_towncode AS b FROM enquiry_address_details", "sztalukcode AS a, sztowncode AS b FROM mst_town "
     + _NEWEST.format(keys="szstatecode, sztalukcode, sztowncode", name="sztowndesc")),
)
LENDING_LOOKUP_TESTS_SQL = " UNION ALL ".join(f"""
SELECT '{name}' AS lookup, count(*) FILTER (d.a IS NULL OR d.b IS NULL) AS null_keys,
       count(*) FILTER (d.a IS NOT NULL AND d.b IS NOT NULL AND m.n IS NULL) AS unmatched,
       count(*) FILTER (m.n = 1) AS matched_once, count(*) FILTER (m.n > 1) AS multiplied
FROM (SELECT {details}) d LEFT JOIN (SELECT a, b, count(*) AS n FROM (SELECT {master}) GROUP BY a, b) m ON m.a = d.a AND m.b = d.b
""" for name, details, master in _LOOKUPS)


def lending_lookup_tests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each master lookup of the lending reports: rows without key, match, or with several matches."""
    return applications.lending_lookup_tests(*read_tables(
        spark, data_dir, "tr_holdpaymentdetails", "t_deviation", "t_bureau_references", "enquiry_address_details",
        "crm_m_reason", "mst_town", "lending_masters"))


LINKED_APPLICATIONS_SQL = """
WITH RECURSIVE contact AS (
  SELECT DISTINCT sz_application_no AS propno, 'a' || i_address_sr_no AS c FROM t_bureau_references
  WHERE sz_application_no IS NOT NULL AND i_address_sr_no IS NOT NULL
  UNION SELECT r.sz_application_no, 'm' || a.i_mobileno FROM t_bureau_references r JOIN enquiry_address_details a USING (i_address_sr_no)
  WHERE r.sz_application_no IS NOT NULL AND a.i_mobileno <> 0),
link AS (SELECT DISTINCT x.propno AS a, y.propno AS b FROM contact x JOIN contact y USING (c)),
reach AS (SELECT DISTINCT sz_application_no AS a, sz_application_no AS b FROM t_bureau_references WHERE sz_application_no IS NOT NULL
  UNION SELECT reach.a, link.b FROM reach JOIN link ON link.a = reach.b)
SELECT a AS propno, min(b) AS group_id, count(*) AS applications FROM reach GROUP BY a
"""


def linked_applications_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of applications tied together by shared contacts of their references."""
    references, addresses = read_tables(spark, data_dir, "t_bureau_references", "enquiry_address_details")
    return applications.linked_applications(references, addresses, fresh_dir(spark, "linked-applications"))


def _valid(alias: str, master: str, keys: str, name: str, match: str) -> str:
    return f"""LEFT JOIN LATERAL (SELECT DISTINCT ON ({keys}) {name} AS {alias} FROM {master} WHERE {match}
  AND (dtuserdatetime IS NULL OR enquired_at IS NULL OR dtuserdatetime <= enquired_at)
  ORDER BY {keys}, dtuserdatetime DESC NULLS LAST, {name}) ON true"""


REFERENCE_PLACES_AT_ENQUIRY_SQL = f"""
WITH e AS (SELECT enquiry_no, max(enquiry_completed_date) AS enquired_at FROM on_tbl_trn_qde_bureau_sourcing_det GROUP BY enquiry_no),
x AS (SELECT r.sz_application_no, r.sz_ref_type, r.i_srl_no, r.i_address_sr_no, e.enquired_at, a.sz_state, a.sz_city, a.sz_talukcode, a.sz_towncode
      FROM t_bureau_references r JOIN enquiry_address_details a USING (i_address_sr_no) LEFT JOIN e ON e.enquiry_no = r.sz_application_no),
cities AS (FROM lending_masters WHERE szmaster = 'CITY'), taluks AS (FROM lending_masters WHERE szmaster = 'TALUK')
SELECT sz_application_no, sz_ref_type, i_srl_no, i_address_sr_no, enquired_at, coalesce(city, '') AS city, coalesce(taluk, '') AS taluk,
       coalesce(town, '') AS town
FROM x {_valid('city', 'cities', 'szgroup, szcode', 'szdesc', 'szgroup = x.sz_state AND szcode = x.sz_city')}
{_valid('taluk', 'taluks', 'szgroup, szcode', 'szdesc', 'szgroup = x.sz_state AND szcode = x.sz_talukcode')}
{_valid('town', 'mst_town', 'szstatecode, sztalukcode, sztowncode', 'sztowndesc', 'sztalukcode = x.sz_talukcode AND sztowncode = x.sz_towncode')}
"""


def reference_places_at_enquiry_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place names of each personal reference as they were when the application's enquiry was completed."""
    references, addresses, enquiries, towns, masters = read_tables(
        spark, data_dir, "t_bureau_references", "enquiry_address_details", "on_tbl_trn_qde_bureau_sourcing_det", "mst_town",
        "lending_masters")
    named = lending.split_masters(masters)
    return places.reference_places_at_enquiry(references, addresses, enquiries, named["cities"], named["taluks"], towns)
