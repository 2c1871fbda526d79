"""Exception reports of a billing month: what would bill wrongly, twice or not at all.

Each check is a join or an aggregate over line-level data (one row per code, client or
file), never over pairs of lines, so none of them grows quadratically with repeated codes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leasetally.functions import UNIT_PRICE, money_product, unit_price
from leasetally.operators.analysis import price_lines


def unmapped_customers(client_rows: DataFrame, items: DataFrame, lookup: DataFrame) -> DataFrame:
    """Lease client keys and item keys that the name list lacks, with their row counts.

    ``client_rows`` has the countable lease rows per client (``client_key, rows``).
    """
    known = lookup.select("client_key")
    lease = (
        client_rows.join(known, "client_key", "left_anti")
        .select(F.lit("lease").alias("origin"), "client_key", "rows")
    )
    item = (
        items.groupBy(F.col("customer_file_name").alias("client_key"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .join(known, "client_key", "left_anti")
        .select(F.lit("item").alias("origin"), "client_key", "rows")
    )
    return lease.unionByName(item)


def _codes(prices: DataFrame) -> DataFrame:
    return prices.where(F.col("lx_type_code").isNotNull()).select("lx_type_code").distinct()


def unpriced_codes(lines: DataFrame, prices: DataFrame) -> DataFrame:
    """This month's codes that no price line has; they bill at zero and leave the invoice."""
    return (
        lines.join(_codes(prices), "lx_type_code", "left_anti")
        .groupBy("lx_type_code")
        .agg(
            F.min("customer").alias("customer"),
            F.sum("quantity").alias("quantity"),
            F.count(F.lit(1)).alias("lines"),
        )
    )


def unused_prices(prices: DataFrame, lines: DataFrame, prior: DataFrame) -> DataFrame:
    """Price codes used neither this month nor last month."""
    used = lines.select("lx_type_code").unionByName(prior.select("lx_type_code"))
    return (
        prices.where(F.col("lx_type_code").isNotNull())
        .join(used, "lx_type_code", "left_anti")
        .groupBy("lx_type_code")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def conflicting_prices(prices: DataFrame) -> DataFrame:
    """Codes whose repeated price rows disagree on price or description (null is a value)."""
    rounded = unit_price(F.col("price"))
    return (
        prices.where(F.col("lx_type_code").isNotNull())
        .groupBy("lx_type_code")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.size(F.collect_set(F.struct("price", "invoice_description"))).alias("variants"),
            F.sort_array(F.collect_set(rounded)).cast(f"array<{UNIT_PRICE}>").alias("prices"),
            F.sort_array(F.collect_set("invoice_description")).alias("descriptions"),
        )
        .where((F.col("rows") >= 2) & (F.col("variants") >= 2))
        .drop("variants")
    )


def _code_counts(df: DataFrame, name: str) -> DataFrame:
    return df.groupBy("lx_type_code").agg(F.count(F.lit(1)).alias(name))


def repeated_type_codes(lines: DataFrame, prior: DataFrame, prices: DataFrame) -> DataFrame:
    """Codes repeated on a side of the month's joins, and the detail rows they yield."""
    counts = (
        _code_counts(lines, "line_rows")
        .join(_code_counts(prior, "prior_rows"), "lx_type_code", "full")
        .join(
            _code_counts(prices.where(F.col("lx_type_code").isNotNull()), "price_rows"),
            "lx_type_code",
            "full",
        )
        .na.fill(0, ["line_rows", "prior_rows", "price_rows"])
    )
    line, prior_n, price = F.col("line_rows"), F.col("prior_rows"), F.col("price_rows")
    joined = F.when((line > 0) & (prior_n > 0), line * prior_n).otherwise(line + prior_n)
    return (
        counts.where((line > 1) | (prior_n > 1) | (price > 1))
        .withColumn("detail_rows", joined * F.greatest(price, F.lit(1)))
        .select("lx_type_code", "line_rows", "prior_rows", "price_rows", "detail_rows")
    )


def discontinued_lines(prior: DataFrame, lines: DataFrame) -> DataFrame:
    """Last month's codes with no line this month."""
    return (
        prior.join(lines.select("lx_type_code"), "lx_type_code", "left_anti")
        .groupBy("lx_type_code")
        .agg(
            F.sum("lm_quantity").alias("lm_quantity"),
            F.sum(money_product(F.col("lm_quantity"), F.col("lm_price")))
            .cast(UNIT_PRICE)
            .alias("lm_total"),
        )
    )


def new_lines(lines: DataFrame, prior: DataFrame) -> DataFrame:
    """This month's codes with no prior line."""
    return (
        lines.join(prior.select("lx_type_code"), "lx_type_code", "left_anti")
        .groupBy("lx_type_code")
        .agg(F.min("customer").alias("customer"), F.sum("quantity").alias("quantity"))
    )


def price_changes(lines: DataFrame, prior: DataFrame, prices: DataFrame) -> DataFrame:
    """Codes whose unit price changed since last month, where both months have a price.

    Every side is narrowed to a row per code and price first, so repeated codes multiply
    nothing. ``customer`` is null for a line that this month no longer has.
    """
    now = price_lines(prices).select("lx_type_code", "price").where("price > 0").distinct()
    last = prior.select("lx_type_code", "lm_price").where("lm_price > 0").distinct()
    customers = lines.groupBy("lx_type_code").agg(F.min("customer").alias("customer"))
    return (
        last.join(now, "lx_type_code").where("price <> lm_price").join(customers, "lx_type_code", "left")
        .select(
            "lx_type_code", "price", "lm_price", "customer",
            (F.col("price") - F.col("lm_price")).cast(UNIT_PRICE).alias("price_vs_lm"),
        )
    )


def client_readiness(
    tally: DataFrame,
    names: DataFrame,
    lookup: DataFrame,
    count_lines: DataFrame,
    prices: DataFrame,
) -> DataFrame:
    """Per client key: rows staged, export rejected, name known, lines made and priced.

    ``tally`` is the month's lease tally (staged lease rows per client, status and region,
    rejected exports included).
    """
    staged = tally.groupBy("client_key").agg(
        F.sum("rows").cast("bigint").alias("staged_rows"),
        F.bool_or("rejected").alias("rejected"),
    )
    keys = (
        names.where(F.col("client_key").isNotNull())
        .select("client_key")
        .unionByName(staged.select("client_key"))
        .distinct()
    )
    priced = count_lines.join(
        _codes(prices).withColumn("priced", F.lit(True)), "lx_type_code", "left"
    )
    lines = priced.groupBy("client_key").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.coalesce(F.col("priced"), F.lit(False))).alias("priced_lines"),
    )
    named = lookup.select("client_key", F.lit(True).alias("named"))
    return (
        keys.join(staged, "client_key", "left")
        .join(named, "client_key", "left")
        .join(lines, "client_key", "left")
        .select(
            "client_key",
            F.coalesce("staged_rows", F.lit(0)).cast("bigint").alias("staged_rows"),
            F.coalesce("rejected", F.lit(False)).alias("rejected"),
            F.coalesce("named", F.lit(False)).alias("named"),
            F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
            F.coalesce("priced_lines", F.lit(0)).cast("bigint").alias("priced_lines"),
        )
    )


def billing_exceptions(
    unmapped: DataFrame,
    incomplete: DataFrame,
    rejected_items: DataFrame,
    unpriced: DataFrame,
    uncounted: DataFrame,
) -> DataFrame:
    """Every exception of the run in one review table: ``kind, ref, detail, rows``.

    ``uncounted`` has uncounted lease rows per client and reason (``client_key, reason, rows``).
    """
    none = F.lit(None).cast("string")
    parts = [
        unmapped.select(
            F.concat(F.lit("unmapped "), F.col("origin"), F.lit(" client")).alias("kind"),
            F.col("client_key").alias("ref"),
            none.alias("detail"),
            F.col("rows").cast("bigint").alias("rows"),
        ),
        incomplete.select(
            F.lit("incomplete export").alias("kind"),
            F.col("export_id").cast("string").alias("ref"),
            F.col("reason").alias("detail"),
            F.lit(1).cast("bigint").alias("rows"),
        ),
        rejected_items.select(
            F.lit("item rejected").alias("kind"),
            F.col("line_no").cast("string").alias("ref"),
            F.col("reason").alias("detail"),
            F.lit(1).cast("bigint").alias("rows"),
        ),
        unpriced.select(
            F.lit("unpriced code").alias("kind"),
            F.col("lx_type_code").alias("ref"),
            none.alias("detail"),
            F.col("lines").cast("bigint").alias("rows"),
        ),
        uncounted.select(
            F.lit("uncounted lease").alias("kind"),
            F.col("client_key").alias("ref"),
            F.col("reason").alias("detail"),
            F.col("rows").cast("bigint").alias("rows"),
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
