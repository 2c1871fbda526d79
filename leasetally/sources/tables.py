"""Readers for the billing inputs stored as Parquet tables.

Each reader selects only the columns billing uses, so the scan's ``ReadSchema`` stays narrow
and filters applied later reach the Parquet reader. A folder holds one ``<table>.parquet``
per input (a file or a folder of parts).
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# Declared input schemas, bound by column name; only the columns billing reads are listed,
# so each scan reads just these columns.
SCHEMAS = {
    "lease_exports": (
        "export_id bigint, path string, modified timestamp_ntz, title string, "
        "header array<string>"
    ),
    "lease_rows": (
        "export_id bigint, row_no bigint, contract_id string, contract_name string, "
        "lease_status string, region string"
    ),
    "customer_names": "line_no bigint, client_key string, customer string",
    "additional_items": (
        "line_no bigint, customer_file_name string, description string, quantity string"
    ),
    "price_matrix": "row_no bigint, lx_type_code string, invoice_description string, price double",
    "analysis_history": (
        "row_no bigint, period date, date string, customer string, lx_type string, "
        "lx_type_code string, invoice_description string, quantity double, price double, "
        "total double, lm_quantity double, lm_price double, lm_total double, "
        "qnty_vs_lm double, price_vs_lm double, total_vs_lm double"
    ),
    "routing_rules": (
        "rule_no bigint, feed_key string, target_key string, match_on string, "
        "prefixes array<string>, exclude_name_prefixes array<string>"
    ),
    "regional_clients": "client_key string, domestic_regions array<string>",
    "received_files": "file_id bigint, path string, modified timestamp_ntz, content binary",
}


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table with its declared schema (no schema inference from file footers)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


@dataclass(frozen=True)
class BillingInputs:
    """The month's inputs as lazy DataFrames.

    ``exports`` is the export manifest (one row per file received) and ``rows`` the decoded
    sheet rows; the rest are the reference tables a billing team maintains by hand.
    """

    exports: DataFrame
    rows: DataFrame
    names: DataFrame
    items: DataFrame
    prices: DataFrame
    history: DataFrame
    rules: DataFrame
    regional: DataFrame


def load_inputs(spark: SparkSession, tables_dir: str) -> BillingInputs:
    """Open every billing input under ``tables_dir``; nothing is read until an action."""
    return BillingInputs(
        exports=read_table(spark, tables_dir, "lease_exports"),
        rows=read_table(spark, tables_dir, "lease_rows"),
        names=read_table(spark, tables_dir, "customer_names"),
        items=read_table(spark, tables_dir, "additional_items"),
        prices=read_table(spark, tables_dir, "price_matrix"),
        history=read_table(spark, tables_dir, "analysis_history"),
        rules=read_table(spark, tables_dir, "routing_rules"),
        regional=read_table(spark, tables_dir, "regional_clients"),
    )
