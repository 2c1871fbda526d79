"""The customer name list: file keys to billing names.

The list is typed by hand. A key may appear on several lines, and the last line wins. Lines
whose key or name is a missing marker are ignored. Keys compare exactly, so a key with a
stray trailing space is a different key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leasetally.functions import is_present


def valid_name_lines(names: DataFrame) -> DataFrame:
    return names.where(is_present(F.col("client_key")) & is_present(F.col("customer")))


def name_lookup(names: DataFrame) -> DataFrame:
    """One row per key: ``client_key, customer`` from the key's greatest line number."""
    return (
        valid_name_lines(names)
        .groupBy("client_key")
        .agg(F.max_by("customer", "line_no").alias("customer"))
    )


def renamed_customers(names: DataFrame) -> DataFrame:
    """Keys given several different names, with the names by last use and the one billed."""
    per_name = valid_name_lines(names).groupBy("client_key", "customer").agg(
        F.max("line_no").alias("last_line")
    )
    return (
        per_name.groupBy("client_key")
        .agg(
            F.sort_array(F.collect_list(F.struct("last_line", "customer"))).alias("uses"),
            F.max_by("customer", "last_line").alias("used"),
        )
        .where(F.size("uses") >= 2)
        .select("client_key", F.transform("uses", lambda u: u["customer"]).alias("names"), "used")
    )


def merged_customers(names: DataFrame) -> DataFrame:
    """Names that two or more keys resolve to; their lines share type codes."""
    return (
        name_lookup(names)
        .groupBy("customer")
        .agg(F.array_sort(F.collect_list("client_key")).alias("keys"))
        .where(F.size("keys") >= 2)
    )
