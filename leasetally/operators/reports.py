"""The final report of a reviewed month: rounded detail, summary and customer summary.

The reviewed detail is rounded to cents first, then grouped per customer and invoice
description: sums for quantities and money, unweighted means for unit prices. Stored totals
are trusted, never recomputed, because review may have corrected them by hand. Rows without
a customer or description (totals rows, discontinued lines) drop out of the grouping.

Every function takes optional leading ``by`` keys (``("period",)``) so that all reviewed
periods can be reported in one pass, each with its own totals row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leasetally.functions import CENTS, cents, round_cents, whole, zero_if_null
from leasetally.operators.analysis import QUANTITY_COLUMNS, with_totals_row

MEASURES = (
    "quantity",
    "price",
    "total",
    "lm_quantity",
    "lm_price",
    "lm_total",
    "qnty_vs_lm",
    "price_vs_lm",
    "total_vs_lm",
)
MEAN_MEASURES = ("price", "lm_price")
TEXT_COLUMNS = ("date", "customer", "lx_type", "lx_type_code", "invoice_description")
SUMMARY_KEYS = ("customer", "invoice_description")
CUSTOMER_MEASURES = ("total", "lm_total", "total_vs_lm")


def rounded_measures() -> list:
    return [
        (whole(F.col(m)) if m in QUANTITY_COLUMNS else cents(F.col(m))).alias(m) for m in MEASURES
    ]


def rounded_detail(detail: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The detail with quantities whole and money rounded half-even to cents."""
    return detail.select(*keep, *TEXT_COLUMNS, *rounded_measures())


def summary_rows(rounded: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per customer and invoice description: sums, and means of unit prices."""
    aggs = []
    for m in MEASURES:
        if m in MEAN_MEASURES:
            # The extra places keep the mean from being rounded before it is rounded to cents.
            aggs.append(round_cents(F.avg(F.col(m).cast("decimal(30,14)"))).alias(m))
        else:
            dtype = "bigint" if m in QUANTITY_COLUMNS else CENTS
            aggs.append(zero_if_null(F.sum(m).cast(dtype), dtype).alias(m))
    keyed = rounded.where(F.col("customer").isNotNull() & F.col("invoice_description").isNotNull())
    return (
        keyed.groupBy(*by, *SUMMARY_KEYS)
        .agg(*aggs)
        .withColumn("is_total", F.lit(False))
    )


def summary(rounded: DataFrame, by: Sequence[str] = (), ordered: bool = True) -> DataFrame:
    """Summary rows plus a totals row that sums every measure, the means included."""
    rows = summary_rows(rounded, by)
    groups = rounded.select(*by).distinct() if by else None
    out = with_totals_row(rows, MEASURES, by, groups=groups).select(*by, *SUMMARY_KEYS, *MEASURES, "is_total")
    return out.orderBy(*by, "is_total", *SUMMARY_KEYS) if ordered else out


def customer_rows(summary_group_rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per customer: sums of the rounded summary's totals."""
    return (
        summary_group_rows.groupBy(*by, "customer")
        .agg(*[F.sum(m).cast(CENTS).alias(m) for m in CUSTOMER_MEASURES])
        .withColumn("is_total", F.lit(False))
    )


def customer_summary(
    summary_group_rows: DataFrame, by: Sequence[str] = (), ordered: bool = True
) -> DataFrame:
    rows = customer_rows(summary_group_rows, by)
    out = with_totals_row(rows, CUSTOMER_MEASURES, by).select(
        *by, "customer", *CUSTOMER_MEASURES, "is_total"
    )
    return out.orderBy(*by, "is_total", "customer") if ordered else out


def largest_variances(customers: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` customers by absolute change against last month (a top-k report).

    ``orderBy().limit()`` plans as a per-partition top-k merged once, so only ``top`` rows
    per task move; ranks are numbered on those rows alone.
    """
    order = (F.abs("total_vs_lm").desc(), F.col("customer").asc())
    best = customers.orderBy(*order).limit(top)
    # One group of at most ``top`` rows: the window runs on the already-limited result.
    return best.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "customer",
        *CUSTOMER_MEASURES,
    )


def invoice_total_mismatch(summary_group_rows: DataFrame) -> DataFrame:
    """Summary lines whose quantity × mean price, to the cent, is not their total."""
    invoiced = round_cents(F.col("quantity").cast("decimal(20,0)") * F.col("price"))
    return (
        summary_group_rows.withColumn("invoiced", invoiced)
        .where(F.col("invoiced") != F.col("total"))
        .select(
            "customer",
            "invoice_description",
            "quantity",
            "price",
            "total",
            "invoiced",
            (F.col("invoiced") - F.col("total")).cast(CENTS).alias("difference"),
        )
    )
