"""One-off charges typed in by hand (abstracts, fees, credits).

A usable item has a file key, a description and a quantity written as a decimal number; the
quantity is truncated toward zero. Everything else is quarantined with a reason rather than
guessed at. Repeated items are billed as repeated lines.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leasetally.functions import is_decimal_text, is_present, truncated_quantity, type_code

ITEM_FIELDS = ("customer_file_name", "description", "quantity")


def _present_count():
    return sum(F.when(is_present(F.col(c)), 1).otherwise(0) for c in ITEM_FIELDS)


def classified_items(items: DataFrame) -> DataFrame:
    """Items with ``reason`` (null for a usable item) and the truncated ``qty``."""
    present = _present_count()
    quantity = truncated_quantity(F.col("quantity"))
    reason = (
        F.when(present <= 1, F.lit("blank"))
        .when(present == 2, F.lit("incomplete"))
        .when(~is_decimal_text(F.col("quantity")) | quantity.isNull(), F.lit("bad quantity"))
    )
    return items.select(
        "line_no", *ITEM_FIELDS, reason.alias("reason"), quantity.alias("qty")
    )


def item_rejects(items: DataFrame) -> DataFrame:
    return classified_items(items).where(F.col("reason").isNotNull()).select(
        "line_no", *ITEM_FIELDS, "reason"
    )


def usable_items(items: DataFrame) -> DataFrame:
    return classified_items(items).where(F.col("reason").isNull())


def item_lines(items: DataFrame, lookup: DataFrame, period: date) -> DataFrame:
    """Usable items as monthly lines; an unknown key bills under the key itself."""
    named = usable_items(items).join(
        lookup.withColumnRenamed("client_key", "customer_file_name"), "customer_file_name", "left"
    )
    customer = F.coalesce(F.col("customer"), F.col("customer_file_name"))
    return named.select(
        "line_no",
        customer.alias("customer"),
        F.lit(period).alias("date"),
        F.col("description").alias("lx_type"),
        type_code(customer, F.col("description")).alias("lx_type_code"),
        F.col("qty").alias("quantity"),
        "customer_file_name",
    )
