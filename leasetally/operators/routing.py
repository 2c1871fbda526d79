"""Routing of shared feeds: one client's export that holds several billed brands.

A routing rule belongs to a feed (the export's client key) and names a target key. A prefix
rule matches when the chosen column (``contract_name`` or ``contract_id``) starts with one
of its prefixes; a row goes to *every* matching target, so a row can be billed twice. A rule
with no column is the feed's remainder: it takes rows that match no prefix rule, except
names that start with one of its excluded prefixes, which then go nowhere.

The rules of each feed are gathered into one array, joined to the rows by feed key and
evaluated per row with higher-order functions, so routing is a narrow, map-side step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leasetally.functions import starts_with_any

ROUTABLE_COLUMNS = ("contract_name", "contract_id")


def feed_rule_sets(rules: DataFrame) -> DataFrame:
    """One row per feed key with its rules as ``array<struct>``."""
    rule = F.struct(
        "rule_no",
        "target_key",
        "match_on",
        F.col("prefixes").cast("array<string>").alias("prefixes"),
        F.col("exclude_name_prefixes").cast("array<string>").alias("exclude_name_prefixes"),
    )
    return rules.groupBy("feed_key").agg(F.sort_array(F.collect_list(rule)).alias("feed_rules"))


def _rule_value(rule: Column) -> Column:
    value = F.lit(None).cast("string")
    for name in reversed(ROUTABLE_COLUMNS):
        value = F.when(rule["match_on"] == F.lit(name), F.col(name)).otherwise(value)
    return value


def _prefix_match(rule: Column) -> Column:
    return rule["match_on"].isNotNull() & starts_with_any(_rule_value(rule), rule["prefixes"])


def _remainder_takes(rule: Column) -> Column:
    return rule["match_on"].isNull() & ~starts_with_any(
        F.col("contract_name"), rule["exclude_name_prefixes"]
    )


def _is_remainder_exclusion(rule: Column) -> Column:
    return rule["match_on"].isNull() & starts_with_any(
        F.col("contract_name"), rule["exclude_name_prefixes"]
    )


def with_targets(rows: DataFrame) -> DataFrame:
    """Adds ``targets`` (distinct billed keys, ascending) and ``excluded`` to routed rows.

    ``rows`` carries ``client_key`` (the export's key) and ``feed_rules`` (null when the key
    is not a feed). A non-feed row keeps its own key. ``excluded`` marks a feed row that
    matched no prefix rule and that a remainder rule's exclusion sends nowhere.
    """
    rules = F.col("feed_rules")
    by_prefix = F.transform(F.filter(rules, _prefix_match), lambda r: r["target_key"])
    by_remainder = F.transform(F.filter(rules, _remainder_takes), lambda r: r["target_key"])
    feed_targets = F.when(F.size(by_prefix) > 0, by_prefix).otherwise(by_remainder)
    excluded = (F.size(by_prefix) == 0) & F.exists(rules, _is_remainder_exclusion)
    return rows.withColumns(
        {
            "is_feed": rules.isNotNull(),
            "targets": F.when(
                rules.isNull(), F.array(F.col("client_key"))
            ).otherwise(F.array_sort(F.array_distinct(feed_targets))),
            "excluded": F.coalesce(rules.isNotNull() & excluded, F.lit(False)),
        }
    )
