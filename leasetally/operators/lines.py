"""The month's billable lines and last month's reviewed lines.

Monthly lines are a UNION ALL of the one-off items and every named client's counts; nothing
is merged, so two identical lines stay two lines. Last month's lines come from the reviewed
analysis of the month before, keeping positive quantities only.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leasetally.functions import previous_month_end, type_code, unit_price, whole
from leasetally.operators.counts import INTERNATIONAL_SUFFIX

LINE_COLUMNS = ("customer", "date", "lx_type", "lx_type_code", "quantity")


def count_lines(
    by_status: DataFrame, by_region: DataFrame, lookup: DataFrame, period: date
) -> DataFrame:
    """Count rows as lines for named clients; ``client_key`` is kept for reporting."""
    status_lines = by_status.select(
        "client_key",
        F.col("lease_status").alias("lx_type"),
        F.lit(None).cast("string").alias("code_suffix"),
        "quantity",
    )
    international = F.col("lx_type").endswith(INTERNATIONAL_SUFFIX)
    region_lines = by_region.select(
        "client_key",
        "lx_type",
        F.when(international, F.concat(F.lit(" - "), F.col("region"))).alias("code_suffix"),
        "quantity",
    )
    counts = status_lines.unionByName(region_lines)
    return counts.join(lookup, "client_key").select(
        "customer",
        F.lit(period).alias("date"),
        "lx_type",
        type_code(
            F.col("customer"), F.col("lx_type"), F.coalesce(F.col("code_suffix"), F.lit(""))
        ).alias("lx_type_code"),
        "quantity",
        "client_key",
    )


def monthly_lines(items: DataFrame, counts: DataFrame) -> DataFrame:
    """UNION ALL of item lines and count lines, with an ``origin`` column."""
    return items.select(*LINE_COLUMNS, F.lit("item").alias("origin")).unionByName(
        counts.select(*LINE_COLUMNS, F.lit("lease").alias("origin"))
    )


def reviewed_period(history: DataFrame, period: date) -> DataFrame:
    """Rows of one reviewed period; the equality on ``period`` reaches the Parquet scan."""
    return history.where(F.col("period") == F.lit(period))


def roll_forward(history: DataFrame, period: date) -> DataFrame:
    """Last month's reviewed lines as this month's prior: ``row_no, lx_type_code, lm_*``.

    Totals rows (null code) are left out, null quantity and price count as 0, and only
    positive quantities are kept, so credits do not enter the comparison.
    """
    quantity = F.coalesce(F.col("quantity"), F.lit(0.0))
    return (
        reviewed_period(history, previous_month_end(period))
        .where(F.col("lx_type_code").isNotNull() & (quantity > 0))
        .select(
            "row_no",
            "lx_type_code",
            whole(quantity).alias("lm_quantity"),
            unit_price(F.coalesce(F.col("price"), F.lit(0.0))).alias("lm_price"),
        )
    )


def history_rows(detail: DataFrame, last_row_no: int) -> DataFrame:
    """A reviewed detail as rows of the analysis history, numbered above ``last_row_no``.

    Numbers are unique but have gaps, so no task has to see all rows.
    """
    measures = (
        "quantity", "price", "total", "lm_quantity", "lm_price", "lm_total",
        "qnty_vs_lm", "price_vs_lm", "total_vs_lm",
    )
    return detail.select(
        (F.monotonically_increasing_id() + F.lit(last_row_no + 1)).alias("row_no"),
        F.date_format("date", "MM/dd/yyyy").alias("date"),
        "customer", "lx_type", "lx_type_code", "invoice_description",
        *[F.col(name).cast("double").alias(name) for name in measures],
    )
