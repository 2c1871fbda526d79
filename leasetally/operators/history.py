"""What all reviewed months together say: restated comparisons, and prices over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leasetally.functions import UNIT_PRICE, money_product, unit_price, whole


def _lines(history: DataFrame) -> DataFrame:
    """Reviewed lines with whole quantities and exact totals; totals rows are left out."""
    quantity = whole(F.coalesce("quantity", F.lit(0.0)))
    price = unit_price(F.coalesce("price", F.lit(0.0)))
    return history.where(F.col("lx_type_code").isNotNull()).select(
        "period", "lx_type_code", "customer", quantity.alias("quantity"), price.alias("price"),
        money_product(quantity, price).alias("total"), (F.coalesce("quantity", F.lit(0.0)) > 0).alias("is_prior"),
    )


def restated_history(history: DataFrame) -> DataFrame:
    """Every month's lines against those of the month before, from quantities and prices alone.

    Stored totals and last-month columns are ignored, so a corrected month shows in its own
    comparison and in the next one. A line takes part twice: in its month, and as the prior
    of the month after, if there is one. One aggregate then puts both together, departed
    lines included. Credits are no prior lines.
    """
    lines = _lines(history)
    months = history.select("period").distinct().select(
        F.col("period").alias("month"), F.date_sub(F.trunc("period", "month"), 1).alias("period"))
    current = lines.select("period", "lx_type_code", "customer", "quantity", "total")
    prior = lines.where("is_prior").join(months, "period").select(
        F.col("month").alias("period"), "lx_type_code", F.col("customer").alias("lm_customer"),
        F.col("quantity").alias("lm_quantity"), F.col("total").alias("lm_total"))
    added = {c: F.coalesce(F.sum(c), F.lit(0)) for c in ("quantity", "total", "lm_quantity", "lm_total")}
    compared = current.unionByName(prior, allowMissingColumns=True).groupBy("period", "lx_type_code").agg(
        F.coalesce(F.min("customer"), F.min("lm_customer")).alias("customer"),
        *(total.cast(UNIT_PRICE if "total" in c else "bigint").alias(c) for c, total in added.items()),
    )
    return compared.withColumns({
        "qnty_vs_lm": F.col("quantity") - F.col("lm_quantity"),
        "total_vs_lm": (F.col("total") - F.col("lm_total")).cast(UNIT_PRICE),
    })


def price_timeline(history: DataFrame) -> DataFrame:
    """Spans of unbroken months in which a code was billed at one price.

    A month without the code at that price ends the span. Months are counted through, so in
    a span their number and their place among the code's months grow together.
    """
    monthly = (
        _lines(history.where("quantity <> 0"))
        .groupBy("lx_type_code", "price", (F.year("period") * 12 + F.month("period")).alias("month"))
        .agg(F.min("period").alias("first"), F.max("period").alias("last"), F.sum("quantity").alias("quantity"))
    )
    place = F.row_number().over(Window.partitionBy("lx_type_code", "price").orderBy("month"))
    return (
        monthly.withColumn("span", F.col("month") - place).groupBy("lx_type_code", "price", "span")
        .agg(
            F.min("first").alias("from_period"), F.max("last").alias("to_period"),
            F.count(F.lit(1)).alias("months"), F.sum("quantity").alias("quantity"),
        )
        .drop("span")
    )
