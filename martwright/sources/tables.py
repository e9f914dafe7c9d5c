"""Declared schemas of every input table, and typed Parquet reads.

Reading under a declared schema skips schema inference (no footer sweep on a
large folder) and pins the types each model relies on. Money in the lending
sources is ``decimal(18,2)``; timestamps are ``timestamp_ntz`` (UTC wall time).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Retail raw extracts.
RETAIL_SCHEMAS = {
    "raw_customers": "id bigint, first_name string, last_name string",
    "raw_orders": "id bigint, user_id bigint, order_date date, status string",
    "raw_payments": "id bigint, order_id bigint, payment_method string, amount bigint",
}

# Lending sources, with the (group, table) name each is published under.
LENDING_SCHEMAS = {
    "tbl_trn_proposallist": "propno string",
    "on_tbl_trn_qde_sourcing_det": "enquiry_no string, enquiry_completed_date timestamp_ntz",
    "tbl_trn_customer_details": "propno string, source_from string",
    "t_document_remarks": (
        "sz_application_no string, i_notification_id bigint, sz_reasoncode string, "
        "sz_doc_remarks string, sz_rcudec string, sz_userid string, sz_activity_code string, "
        "sz_reason_type string, i_srno int"),
    "t_document_scaning": (
        "sz_application_no string, i_notification_id bigint, i_doc_req_srno int, "
        "sz_current_stage_code string, sz_doc_code string, sz_doc_desc string, sz_doc_status string, "
        "c_scan_yn string, dt_doc_date timestamp_ntz, sz_verfiy_status string, "
        "sz_verfiy_results string, sz_verfiy_remarks string, sz_pst_verfiy_status string, "
        "sz_pst_verfiy_results string, sz_pst_verfiy_remarks string, c_pre_sanction_rcu_yn string, "
        "c_pre_reroute_yn string, c_pos_reroute_yn string, sz_verified_by string"),
    "tr_holdpaymentdetails": (
        "szloanapplnno string, isrno int, szdoccode string, szreasoncode string, iholdpercent int, "
        "fholdamount decimal(18,2), creleasedyn string, dtreleased timestamp_ntz"),
    "t_deviation": (
        "sz_application_no string, i_deviation_srno int, sz_severity string, c_status string, "
        "sz_user_deviation_code string, sz_reason_code string, c_mitigant_met_status string, "
        "c_user_specified_yn string, sz_remarks_auth string, sz_approval_userid string, sz_userid string"),
    "crm_m_reason": "sz_reason_code string, sz_reason_type_code string, sz_reason_desc string",
    "mst_town": ("szstatecode string, sztalukcode string, sztowncode string, sztowndesc string, "
                 "dtuserdatetime timestamp_ntz"),
}

# Masters and secondary sources that the lending reports join but that are
# managed outside the loan-origination extracts.
MASTER_SCHEMAS = {
    "rsk_m_deviation": "sz_deviation_code string, sz_deviation_desc string",
    "base_sec_mst_systemuser": "szuser_code string, szuser_name string",
    "tbl_mst_employee": "emp_no string, designation string",
    "tbl_mst_generalcondition": "szsystemname string, szcondition string, szdesc string, doc_code string",
    "tbl_mst_city": "szstatecode string, szcitycode string, szdesc string, dtuserdatetime timestamp_ntz",
    "tbl_mst_taluk": "szstatecode string, sztalukcode string, sztalukdesc string, dtuserdatetime timestamp_ntz",
    "t_bureau_references": (
        "sz_application_no string, sz_ref_type string, i_srl_no bigint, sz_first_name string, "
        "sz_middle_name string, sz_last_name string, sz_relationship string, i_address_sr_no bigint"),
    "enquiry_address_details": (
        "i_address_sr_no bigint, sz_address_1 string, sz_address_2 string, sz_landmark string, "
        "sz_state string, sz_city string, sz_talukcode string, sz_towncode string, "
        "sz_postal_code string, sz_land_line_no string, i_mobileno bigint, sz_email string"),
    "on_tbl_trn_qde_bureau_sourcing_det": "enquiry_no string, enquiry_completed_date timestamp_ntz, source_from string",
    "lending_masters": "szmaster string, szgroup string, szcode string, szdesc string, dtuserdatetime timestamp_ntz",
}

# Source group of each lending table (the first part of its two-part name).
SOURCE_GROUPS = {
    "tbl_trn_proposallist": "trn_biusr_rptdb",
    "on_tbl_trn_qde_sourcing_det": "trn_onlineusr_apidb",
    "tbl_trn_customer_details": "trn_biusr_rptdb_ingest",
    "t_document_remarks": "trn_los5_los5db",
    "t_document_scaning": "trn_los5_los5db",
    "tr_holdpaymentdetails": "trn_los5_los5db",
    "t_deviation": "trn_los5_los5db",
    "crm_m_reason": "trn_los5_los5db",
    "mst_town": "trn_losnew_lmsdb",
}

SCHEMAS = {**RETAIL_SCHEMAS, **LENDING_SCHEMAS, **MASTER_SCHEMAS}


def schema_of(name: str) -> StructType:
    """The declared schema of a table as a ``StructType``."""
    return StructType.fromDDL(SCHEMAS[name])


def table_path(data_dir: str, name: str) -> str:
    """Location of a table inside a data folder (a file or a folder of parts)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table from ``data_dir`` under its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables under their declared schemas."""
    return [read_table(spark, data_dir, n) for n in names]
