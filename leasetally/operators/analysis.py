"""The priced detail: this month's lines against last month's, with prices and variances.

``FULL JOIN prior ON code`` keeps new and discontinued lines; ``LEFT JOIN prices ON code``
prices both. Codes are not unique on any side, and plain join semantics apply: two current
lines against two prior lines give four rows. Money is exact ``decimal(18,4)``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leasetally.functions import (
    UNIT_PRICE,
    money_product,
    round_cents,
    unit_price,
    whole,
    zero_if_null,
)

DETAIL_COLUMNS = (
    "date",
    "customer",
    "lx_type",
    "lx_type_code",
    "invoice_description",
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
# Columns the totals row of a detail sums; prices are left null there.
DETAIL_TOTALS = ("quantity", "total", "lm_quantity", "lm_total", "qnty_vs_lm", "total_vs_lm")
MONEY_SUM = "decimal(38,4)"
QUANTITY_COLUMNS = ("quantity", "lm_quantity", "qnty_vs_lm")


def price_lines(prices: DataFrame) -> DataFrame:
    """Price matrix rows with a code: ``lx_type_code, invoice_description, price``."""
    return prices.where(F.col("lx_type_code").isNotNull()).select(
        "lx_type_code", "invoice_description", unit_price(F.col("price")).alias("price")
    )


def measures(quantity: Column, price: Column, lm_quantity: Column, lm_price: Column) -> list:
    """The nine measures from quantities and unit prices (nulls count as 0)."""
    q = zero_if_null(quantity, "bigint")
    p = zero_if_null(price, UNIT_PRICE)
    lq = zero_if_null(lm_quantity, "bigint")
    lp = zero_if_null(lm_price, UNIT_PRICE)
    total = money_product(q, p)
    lm_total = money_product(lq, lp)
    return [
        q.alias("quantity"),
        p.alias("price"),
        total.alias("total"),
        lq.alias("lm_quantity"),
        lp.alias("lm_price"),
        lm_total.alias("lm_total"),
        (q - lq).alias("qnty_vs_lm"),
        (p - lp).cast(UNIT_PRICE).alias("price_vs_lm"),
        (total - lm_total).cast(UNIT_PRICE).alias("total_vs_lm"),
    ]


def detail_rows(lines: DataFrame, prior: DataFrame, prices: DataFrame) -> DataFrame:
    """Joined, priced and derived detail rows, without the totals row."""
    current = lines.select("customer", "date", "lx_type", "lx_type_code", "quantity")
    last = prior.select("lx_type_code", "lm_quantity", "lm_price")
    joined = current.join(last, "lx_type_code", "full").join(
        price_lines(prices), "lx_type_code", "left"
    )
    return joined.select(
        "date",
        "customer",
        "lx_type",
        "lx_type_code",
        "invoice_description",
        *measures(F.col("quantity"), F.col("price"), F.col("lm_quantity"), F.col("lm_price")),
        F.lit(False).alias("is_total"),
    )


def with_totals_row(
    rows: DataFrame,
    summed: Sequence[str],
    by: Sequence[str] = (),
    zero_if_empty: bool = True,
    groups: DataFrame | None = None,
) -> DataFrame:
    """Appends one totals row (per ``by`` group) with ``is_total`` true.

    Summed columns keep their type; every other column is null on the totals row. With no
    ``by`` columns a totals row exists even for empty input, as a spreadsheet total would;
    ``groups`` lists ``by`` values that have one even without rows.
    """
    sums = []
    for c in summed:
        dtype = rows.schema[c].dataType.simpleString()
        total = F.sum(c).cast(dtype)
        sums.append((zero_if_null(total, dtype) if zero_if_empty else total).alias(c))
    if by:
        all_groups = rows if groups is None else rows.unionByName(groups, allowMissingColumns=True)
        totals = all_groups.groupBy(*by).agg(*sums)
    else:
        totals = rows.agg(*sums)
    totals = totals.withColumn("is_total", F.lit(True))
    return rows.unionByName(totals, allowMissingColumns=True)


def detail_order(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """By code, then description, nulls last, each totals row after its rows."""
    return df.orderBy(
        *by,
        "is_total",
        F.col("lx_type_code").asc_nulls_last(),
        F.col("invoice_description").asc_nulls_last(),
    )


def detail_totals(lines: DataFrame, prior: DataFrame, prices: DataFrame) -> DataFrame:
    """The totals row of :func:`detail_rows`, without its joins.

    A code with c current lines, l prior ones and p prices has max(c, 1) · max(l, 1) · max(p, 1)
    detail rows. So each of its sums is that of one side, as often as the other sides repeat
    it, and one aggregate per code over all three inputs gives every total.
    """
    last = prior.select("lx_type_code", "lm_quantity", money_product(F.col("lm_quantity"), F.col("lm_price")).alias("lm_total"))
    sides = (
        lines.select("lx_type_code", "quantity", F.lit("current").alias("side"))
        .unionByName(last.withColumn("side", F.lit("last")), allowMissingColumns=True)
        .unionByName(price_lines(prices).select("lx_type_code", "price", F.lit("price").alias("side")), allowMissingColumns=True)
    )
    times = {side: F.greatest(F.count_if(F.col("side") == side), F.lit(1)) for side in ("current", "last", "price")}
    per_code = sides.groupBy("lx_type_code").agg(
        (F.sum("quantity") * times["last"] * times["price"]).alias("quantity"),
        (F.sum("quantity").cast("decimal(20,0)") * times["last"] * F.sum("price")).cast(MONEY_SUM).alias("total"),
        (F.sum("lm_quantity") * times["current"] * times["price"]).alias("lm_quantity"),
        (F.sum("lm_total").cast(MONEY_SUM) * times["current"] * times["price"]).cast(MONEY_SUM).alias("lm_total"),
    )
    sums = per_code.agg(*(
        zero_if_null(F.sum(c).cast(kind), kind).alias(c)
        for c, kind in (("quantity", "bigint"), ("total", UNIT_PRICE), ("lm_quantity", "bigint"), ("lm_total", UNIT_PRICE))
    ))
    return sums.withColumns({
        "qnty_vs_lm": F.col("quantity") - F.col("lm_quantity"),
        "total_vs_lm": (F.col("total") - F.col("lm_total")).cast(UNIT_PRICE),
        "is_total": F.lit(True),
    })


def initial_analysis(
    lines: DataFrame, prior: DataFrame, prices: DataFrame, period: date, ordered: bool = True
) -> DataFrame:
    """The month's detail with a totals row, as reviewed before invoicing."""
    totals = detail_totals(lines, prior, prices)
    detail = detail_rows(lines, prior, prices).unionByName(totals, allowMissingColumns=True)
    detail = detail.select(*DETAIL_COLUMNS, "is_total")
    return detail_order(detail) if ordered else detail


def recalculated(reviewed: DataFrame) -> DataFrame:
    """A reviewed detail with totals and variances recomputed from quantities and prices."""
    rows = reviewed.where(F.col("lx_type_code").isNotNull()).select(
        "row_no",
        "customer",
        "lx_type_code",
        "invoice_description",
        *measures(
            whole(F.col("quantity")),
            unit_price(F.col("price")),
            whole(F.col("lm_quantity")),
            unit_price(F.col("lm_price")),
        ),
        F.lit(False).alias("is_total"),
    )
    return with_totals_row(rows, DETAIL_TOTALS)


def reviewed_total_mismatches(history: DataFrame) -> DataFrame:
    """Reviewed rows whose stored total is not quantity × price, to the cent."""
    quantity = whole(F.coalesce(F.col("quantity"), F.lit(0.0)))
    price = unit_price(F.coalesce(F.col("price"), F.lit(0.0)))
    total = round_cents(unit_price(F.coalesce(F.col("total"), F.lit(0.0))))
    rows = history.where(F.col("lx_type_code").isNotNull()).select(
        "row_no",
        "period",
        "lx_type_code",
        quantity.alias("quantity"),
        price.alias("price"),
        total.alias("total"),
    )
    expected = round_cents(money_product(F.col("quantity"), F.col("price")))
    return (
        rows.withColumn("expected", expected)
        .where(F.col("total") != F.col("expected"))
        .withColumn("difference", (F.col("total") - F.col("expected")).cast("decimal(18,2)"))
    )
