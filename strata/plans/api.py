"""API jobs: gate, check and re-write the landed API pages, read their records and
keep the current state, price history and field inventory of each endpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.operators import api as A
from strata.session import Tables

PRODUCT_FIELDS = ["title", "category", "brand", "price", "stock"]
USER_FIELDS = ["first_name", "last_name", "age", "email", "city", "state", "postal_code", "company_name"]


def status_gate_job(spark: SparkSession, data_dir: str, mode: str = "flag") -> DataFrame:
    """Which responses may be landed. In ``raise`` mode the job fails when any
    response failed the gate; the returned rows are the same in both modes."""
    gate = A.status_gate(Tables(spark, data_dir).api_responses)
    if mode == "raise":
        A.require_all_ok(gate)
    elif mode != "flag":
        raise ValueError(f"unknown mode {mode!r}")
    return gate


def json_parse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity and top-level shape of every response body."""
    return A.parse_report(Tables(spark, data_dir).api_responses)


def json_serialize_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good documents in the landed form, with their byte size."""
    return A.landed_documents(Tables(spark, data_dir).api_responses).select("response_id", "landed_text", "size_bytes")


def read_json_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product records of good pages, one row per record per response."""
    return A.product_records(Tables(spark, data_dir).api_responses)


def products_latest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of every product with when it was first and last seen."""
    records = A.product_records(Tables(spark, data_dir).api_responses)
    return A.latest_records(records, "product_id", PRODUCT_FIELDS, seen=True)


def users_latest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of every user, flattened."""
    records = A.user_records(Tables(spark, data_dir).api_responses)
    return A.latest_records(records, "user_id", USER_FIELDS)


def price_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price periods of every product."""
    return A.price_history(A.product_records(Tables(spark, data_dir).api_responses))


def field_inventory_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field paths delivered per endpoint."""
    return A.field_inventory(Tables(spark, data_dir).api_responses)
