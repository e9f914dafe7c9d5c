"""The monthly run of all five lending reports, January and then February 2024.

:func:`month_sql` states in plain SQL which rows each report has after both runs; the tests
compare the published versions with it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from martwright.plans import lending
from martwright.session import fresh_dir
from martwright.sources.snapshots import SnapshotStore
from martwright.sources.tables import read_tables

MONTHS = (datetime(2024, 1, 15, 12), datetime(2024, 2, 15, 12))


def lending_sources(spark: SparkSession, data_dir: str) -> lending.LendingSources:
    """Every input of the monthly run. The bureau's enquiries also name their customers' channels."""
    (proposals, enquiries, customers, remarks, scans, holds, deviations, reasons, towns, masters, references, addresses,
     bureau) = read_tables(
        spark, data_dir, "tbl_trn_proposallist", "on_tbl_trn_qde_sourcing_det", "tbl_trn_customer_details",
        "t_document_remarks", "t_document_scaning", "tr_holdpaymentdetails", "t_deviation", "crm_m_reason", "mst_town",
        "lending_masters", "t_bureau_references", "enquiry_address_details", "on_tbl_trn_qde_bureau_sourcing_det")
    return lending.LendingSources(
        proposals=proposals, enquiries=enquiries, customer_details=customers, remarks=remarks, scans=scans, holds=holds,
        deviations=deviations, reasons=reasons, towns=towns, references=references, addresses=addresses,
        bureau_enquiries=bureau, bureau_customer_details=bureau.withColumnRenamed("enquiry_no", "propno"),
        **lending.split_masters(masters))


def lending_months_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both months from empty snapshots and account for every published version, one row per run and report."""
    store, sources = SnapshotStore(spark, fresh_dir(spark, "lending-months")), lending_sources(spark, data_dir)
    first, second = (lending.lending_month_refresh(store, sources, as_of) for as_of in MONTHS)
    return first.unionByName(second).drop("version")


# -- the same in SQL --------------------------------------------------------------

REMARKS_SELECT = """substring(sz_application_no, 1, 80) AS propno, CAST(i_notification_id AS DECIMAL(38,6)) AS notifaction_id,
  substring(sz_reasoncode, 1, 80) AS reasoncode, {remarks} AS doc_remarks, substring(sz_rcudec, 1, 2) AS decision,
  substring(sz_userid, 1, 60) AS userid, substring(sz_activity_code, 1, 80) AS activity_code,
  substring(sz_reason_type, 1, 80) AS reason_type, CAST(i_srno AS DECIMAL(38,6)) AS srno"""

SCAN_SELECT = """sz_application_no AS propno, i_notification_id AS notification_id, i_doc_req_srno AS doc_req_srno,
  sz_current_stage_code AS current_stage_code, sz_doc_code AS doc_code, sz_doc_desc AS doc_desc,
  {status} AS doc_status, c_scan_yn AS scan_yn, dt_doc_date AS doc_date, sz_verfiy_status AS verfiy_status,
  sz_verfiy_results AS verfiy_results, sz_verfiy_remarks AS verfiy_remarks, sz_pst_verfiy_status AS pst_verfiy_status,
  sz_pst_verfiy_results AS pst_verfiy_results, sz_pst_verfiy_remarks AS pst_verfiy_remarks,
  c_pre_sanction_rcu_yn AS pre_sanction_rcu_yn, c_pre_reroute_yn AS pre_reroute_yn,
  c_pos_reroute_yn AS pos_reroute_yn, sz_verified_by AS verified_by"""

DEFERRAL_ROWS_SQL = """
SELECT h.szloanapplnno AS propno, h.isrno AS sl_no,
  CASE WHEN gc.szsystemname = '001' AND gc.szcondition = 'HOLDPAYMENTDOCUMENT' THEN gc.szdesc END AS document_name,
  CASE WHEN r.sz_reason_type_code = 'HP' THEN r.sz_reason_desc END AS hold_reason,
  h.iholdpercent AS hold_percent, h.fholdamount AS hold_amount, h.creleasedyn AS hold_release_status,
  h.dtreleased AS hold_released_date, TIMESTAMP '{stamp}' AS update_on
FROM tr_holdpaymentdetails h
LEFT JOIN crm_m_reason r ON h.szreasoncode = r.sz_reason_code
LEFT JOIN {conditions} ON h.szdoccode = h.szloanapplnno
"""
MASTER_CONDITIONS = """(SELECT szgroup AS szsystemname, szcode AS szcondition, szdesc FROM lending_masters
  WHERE szmaster = 'CONDITION') gc"""

_DEVIATION_COLUMNS = """d.sz_application_no AS propno, d.i_deviation_srno AS activity_id, CAST(trim(d.sz_severity) AS INTEGER) AS slno,
  {flag} AS deviation_flag, d.sz_user_deviation_code AS deviation_code, dm.szdesc AS deviation, d.sz_reason_code AS reason_code,
  CASE WHEN r.sz_reason_type_code = 'DEV_REJ_REASON' THEN r.sz_reason_desc END AS reason, d.c_mitigant_met_status AS mitigant_status,
  CAST(trim(d.sz_severity) AS INTEGER) AS deviation_level, u.szdesc AS apporved_by,
  CASE d.c_user_specified_yn WHEN 'Y' THEN 'Authorized' WHEN 'N' THEN 'Unauthorized/Rejected' END AS deviation_status,
  CASE WHEN r.sz_reason_type_code = 'DEV_APP_REASON' THEN r.sz_reason_desc END AS appr_reason, d.sz_remarks_auth AS app_remarks,
  'ADMIN' AS update_by, TIMESTAMP '{stamp}' AS updated_on, {approver} AS approval_userid, {designation} AS approval_designation
FROM t_deviation d
LEFT JOIN (FROM lending_masters WHERE szmaster = 'DEVIATION') dm ON dm.szcode = d.sz_user_deviation_code
LEFT JOIN crm_m_reason r ON r.sz_reason_code = d.sz_reason_code
LEFT JOIN (FROM lending_masters WHERE szmaster = 'USER') u ON u.szcode = d.sz_approval_userid"""
DEVIATION_LISTED_SQL = "SELECT " + _DEVIATION_COLUMNS.replace("{flag}", "d.c_status").replace(
    "{approver}", "coalesce(d.sz_approval_userid, d.sz_userid)").replace("{designation}", "coalesce(e.szdesc, '')") + """
LEFT JOIN (FROM lending_masters WHERE szmaster = 'EMPLOYEE') e
  ON CAST(TRY_CAST(e.szcode AS DECIMAL(38,0)) AS VARCHAR) = coalesce(d.sz_approval_userid, d.sz_userid)"""
DEVIATION_PROSPECT_SQL = "SELECT " + _DEVIATION_COLUMNS.replace("{flag}", "d.c_user_specified_yn").replace(
    "{approver}", "CAST(NULL AS VARCHAR)").replace("{designation}", "CAST(NULL AS VARCHAR)")

_NEWEST = "QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY dtuserdatetime DESC NULLS FIRST, {name}) = 1"
REFERENCE_COLUMNS = ("ref_name", "relation", "address1", "address2", "address3", "landmark", "state", "city", "taluk", "town",
                     "pincode", "contact1", "contact2", "mobile1", "email", "email2", "update_on")
REFERENCE_ROWS_SQL = f"""
SELECT propno, ref_type, row_number() OVER (ORDER BY {', '.join(f'{c} NULLS FIRST' for c in ('propno', 'ref_type', *REFERENCE_COLUMNS))}) AS slno,
  {', '.join(REFERENCE_COLUMNS)}
FROM (SELECT r.sz_application_no AS propno, r.sz_ref_type AS ref_type,
        coalesce(r.sz_first_name, '') || ' ' || coalesce(r.sz_middle_name, '') || ' ' || coalesce(r.sz_last_name, '') AS ref_name,
        r.sz_relationship AS relation, a.sz_address_1 AS address1, a.sz_address_2 AS address2, CAST(NULL AS VARCHAR) AS address3,
        a.sz_landmark AS landmark, a.sz_state AS state, coalesce(c.szdesc, '') AS city, coalesce(t.szdesc, '') AS taluk,
        coalesce(w.sztowndesc, '') AS town, substring(a.sz_postal_code, 1, 6) AS pincode, a.sz_land_line_no AS contact1,
        CAST(NULL AS VARCHAR) AS contact2, CAST(a.i_mobileno AS VARCHAR) AS mobile1, a.sz_email AS email,
        CAST(NULL AS VARCHAR) AS email2, TIMESTAMP '{{stamp}}' AS update_on
      FROM {{keys}} k JOIN t_bureau_references s ON s.sz_application_no = k.propno
      JOIN t_bureau_references r ON r.sz_application_no = s.sz_application_no AND r.sz_ref_type = s.sz_ref_type AND r.i_srl_no = s.i_srl_no
      JOIN enquiry_address_details a ON a.i_address_sr_no = r.i_address_sr_no
      LEFT JOIN (FROM lending_masters WHERE szmaster = 'CITY' {_NEWEST.format(keys='szgroup, szcode', name='szdesc')}) c
        ON c.szgroup = a.sz_state AND c.szcode = a.sz_city
      LEFT JOIN (FROM lending_masters WHERE szmaster = 'TALUK' {_NEWEST.format(keys='szgroup, szcode', name='szdesc')}) t
        ON t.szgroup = a.sz_state AND t.szcode = a.sz_talukcode
      LEFT JOIN (FROM mst_town {_NEWEST.format(keys='szstatecode, sztalukcode, sztowncode', name='sztowndesc')}) w
        ON w.sztalukcode = a.sz_talukcode AND w.sztowncode = a.sz_towncode)
"""

PROSPECTS_SQL = """SELECT enquiry_no AS propno FROM {enquiries}
WHERE CAST(enquiry_completed_date AS DATE) BETWEEN DATE '{month}-01' AND last_day(DATE '{month}-01')
  AND enquiry_no NOT IN (SELECT {key} FROM {customers} WHERE source_from = 'DIYA')"""


def _fresh(number: int, stamp: str) -> dict[str, tuple[str, str]]:
    """For each report, the table of keys that a run rebuilds, and the rows it builds anew."""
    listed, late, bureau = "tbl_trn_proposallist", f"late{number}", f"bureau{number}"
    among = "IN (SELECT propno FROM {})".format
    other = lambda second, first, keys: f"SELECT * FROM ({second}) UNION ALL SELECT _.* FROM ({first}) _ " \
                                        f"WHERE NOT EXISTS (SELECT 1 FROM {keys} k WHERE k.propno = _.propno)"
    return {
        "document_remarks": (listed, f"SELECT {REMARKS_SELECT.format(remarks='substring(sz_doc_remarks, 1, 8000)')} "
                                     f"FROM t_document_remarks WHERE sz_application_no {among(listed)}"),
        "document_scanning": (f"keys{number}", f"SELECT {SCAN_SELECT.format(status='sz_doc_status')} FROM t_document_scaning "
                                               f"WHERE sz_application_no {among(f'keys{number}')}"),
        "deferral": (f"keys{number}", DEFERRAL_ROWS_SQL.format(stamp=stamp, conditions=MASTER_CONDITIONS)
                     + f"WHERE h.szloanapplnno {among(f'keys{number}')}"),
        "deviation": (f"keys{number}", other(
            DEVIATION_PROSPECT_SQL.format(stamp=stamp) + f" WHERE d.sz_application_no {among(late)}",
            DEVIATION_LISTED_SQL.format(stamp=stamp) + f" WHERE d.sz_application_no {among(listed)}", late)),
        "customer_reference": (f"bureau_keys{number}", other(
            REFERENCE_ROWS_SQL.format(stamp=stamp, keys=bureau), REFERENCE_ROWS_SQL.format(stamp=stamp, keys=listed), bureau)),
    }


def month_sql(second_tables: dict[str, str] | None = None) -> str:
    """Common table expressions of both runs: ``<report>1`` and ``<report>2`` are the published versions, ``<report>_old``
    the rows that the second run carries forward. ``second_tables`` renames tables that the second run reads."""
    parts = []
    for n, month in ((1, "2024-01"), (2, "2024-02")):
        parts += [
            f"late{n} AS (" + PROSPECTS_SQL.format(enquiries="on_tbl_trn_qde_sourcing_det", month=month, key="propno",
                                                   customers="tbl_trn_customer_details") + ")",
            f"bureau{n} AS (" + PROSPECTS_SQL.format(enquiries="on_tbl_trn_qde_bureau_sourcing_det", month=month, key="enquiry_no",
                                                     customers="on_tbl_trn_qde_bureau_sourcing_det") + ")",
            f"keys{n} AS (SELECT propno FROM tbl_trn_proposallist UNION SELECT propno FROM late{n})",
            f"bureau_keys{n} AS (SELECT propno FROM tbl_trn_proposallist UNION SELECT propno FROM bureau{n})"]
    for report, (_, rows) in _fresh(1, "2024-01-15 12:00:00").items():
        parts.append(f"{report}1 AS MATERIALIZED (SELECT DISTINCT * FROM ({rows}))")
    for report, (keys, rows) in _fresh(2, "2024-02-15 12:00:00").items():
        for old, new in (second_tables or {}).items():
            rows = rows.replace(f"FROM {old}", f"FROM {new}").replace(f"JOIN {old}", f"JOIN {new}")
        parts.append(f"{report}_old AS (SELECT * FROM {report}1 p WHERE NOT EXISTS (SELECT 1 FROM {keys} k WHERE k.propno = p.propno))")
        parts.append(f"{report}2 AS MATERIALIZED (SELECT * FROM ({rows}) UNION SELECT * FROM {report}_old)")
    return ",\n".join(parts)


LENDING_MONTHS_SQL = f"WITH {month_sql()}\n" + "\nUNION ALL\n".join(
    f"SELECT TIMESTAMP '{as_of}' AS as_of, '{report}' AS report, count(*) AS rows, count(DISTINCT propno) AS applications, "
    f"{carried} AS carried_rows FROM {report}{n}"
    for report in lending.REPORT_NAMES.values()
    for n, as_of, carried in ((1, MONTHS[0], "0"), (2, MONTHS[1], f"(SELECT count(*) FROM {report}_old)")))
