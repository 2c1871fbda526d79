"""Suggestions for gaps that would leave a client or a line unbilled."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leasetally.functions import unit_price
from leasetally.operators.customers import valid_name_lines
from leasetally.operators.spread import clustered

_VARIANTS = 200  # of a key of some 20 characters


def price_proposals(unpriced: DataFrame, names: DataFrame, lookup: DataFrame, prices: DataFrame, history: DataFrame, period: date) -> DataFrame:
    """Price lines for codes that have none, from where the same line was priced before.

    * ``former name``: the line under another name that the name list has for the customer.
    * ``last reviewed``: the code itself in the latest reviewed month that had it priced.

    A code without either gets one row without a proposal.
    """
    codes = unpriced.select("lx_type_code", "customer")
    former = (
        valid_name_lines(names).select("client_key", F.col("customer").alias("former"))
        .join(lookup, "client_key").where("former <> customer").select("customer", "former").distinct()
    )
    rest = F.expr("substring(lx_type_code, length(customer) + 1)")
    renamed = codes.join(former, "customer").select("lx_type_code", F.concat("former", rest).alias("source_code"))
    listed = prices.where("price is not null").select(F.col("lx_type_code").alias("source_code"), "invoice_description", "price")
    by_name = renamed.join(listed, "source_code").withColumn("source", F.lit("former name"))

    reviewed = (
        history.where((F.col("period") < F.lit(period)) & F.col("invoice_description").isNotNull() & F.col("price").isNotNull())
        .select("lx_type_code", "period", "invoice_description", "price").join(codes.select("lx_type_code"), "lx_type_code", "left_semi")
    )
    latest = reviewed.groupBy("lx_type_code").agg(F.max("period").alias("period"))
    by_month = reviewed.join(latest, ["lx_type_code", "period"]).drop("period").withColumns(
        {"source_code": F.col("lx_type_code"), "source": F.lit("last reviewed")})

    found = by_name.unionByName(by_month).withColumn("price", unit_price(F.col("price"))).distinct()
    return codes.join(found, "lx_type_code", "left").select("lx_type_code", "customer", "source", "source_code", "invoice_description", "price")


def _shortened(text: Column) -> Column:
    """The text without each one of its characters in turn; nothing for an empty text."""
    places = F.when(F.char_length(text) > 0, F.sequence(F.lit(1), F.char_length(text))).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.char_length(text))))


def key_suggestions(unmapped: DataFrame, lookup: DataFrame) -> DataFrame:
    """Known client keys that are at most two typing slips away from an unknown one.

    Case and white space don't count. Two texts that two edits apart turn into each other
    share a text that both give by leaving out at most two characters. Keys are joined on
    those, so no key is compared with all others.
    """

    def variants(keys: DataFrame, name: str) -> DataFrame:
        plain = keys.withColumn(name, F.lower(F.regexp_replace("client_key", r"(?U)\s", "")))
        once = plain.withColumn("once", _shortened(F.col(name)))
        every = F.concat(F.array(name), F.col("once"), F.flatten(F.transform("once", _shortened)))
        return once.withColumn("variant", F.explode(F.array_distinct(every))).drop("once")

    # A key has hundreds of variants, which the planner does not foresee: it would broadcast
    # them, or leave them all to the task that has the few keys.
    typed = unmapped.select("client_key").distinct()
    total = _VARIANTS * max(typed.count(), lookup.count())
    unknown = clustered(variants(typed, "typed"), total, "variant")
    known = clustered(variants(lookup, "listed").withColumnRenamed("client_key", "known_key"), total, "variant")
    pairs = unknown.join(known.hint("merge"), "variant").withColumn("distance", F.levenshtein("typed", "listed"))
    return pairs.where("distance <= 2").select("client_key", "known_key", "customer", "distance").distinct()
