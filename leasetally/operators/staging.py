"""Staging: the month's sheet rows of the kept exports, routed to the keys they bill under.

Plan shape, for a sheet-row table of any size:

1. The kept-export dimension (one row per client and kind, with its reject reason) is
   joined to the rows. It grows with the number of files, not rows, and is broadcast after
   a size check (:func:`leasetally.operators.joins.bounded_broadcast`).
2. Routing evaluates each feed's rules per row (the rules are broadcast the same way) and
   gives the keys that the row is billed under. It runs where the rows are read, so the
   long contract names that it looks at need not be shuffled to be counted.
3. Exact repeats are dropped with a hash aggregate keyed on the row's values. Copies share
   ``(export_id, row_no)`` and every value, and the export's key, kind and reject reason
   depend on ``export_id`` alone, so this equals de-duplication on ``(export_id, row_no)``.
   The rows are clustered on ``(export_id, row_no)`` first. Without that, a shuffle join on
   ``export_id`` would already satisfy the aggregate's clustering, and one export holding a
   third of all rows would be de-duplicated by one task; with it, the key is fine-grained
   and the work spreads evenly whichever join Spark picks. The number of tasks grows with the
   rows, since each keeps all of its rows in memory (:mod:`leasetally.operators.spread`).
4. ``explode`` emits one row per target.

Only step 3 shuffles rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leasetally.functions import na_to_null
from leasetally.operators.exports import kept_exports, reject_reason
from leasetally.operators.joins import bounded_broadcast
from leasetally.operators.routing import feed_rule_sets, with_targets
from leasetally.operators.spread import clustered
from leasetally.sources.tables import BillingInputs

# What a sheet row itself says.
ROW_COLUMNS = ("contract_id", "contract_name", "lease_status", "region")
STAGED_COLUMNS = ("period", "kind", "client_key", "export_id", "row_no", *ROW_COLUMNS)


def export_dimension(inputs: BillingInputs) -> DataFrame:
    """Kept exports with ``export_id, client_key, kind, reject_reason``."""
    return reject_reason(kept_exports(inputs.exports), inputs.regional).select(
        "export_id", "client_key", "kind", "reject_reason"
    )


def feed_exports(inputs: BillingInputs) -> DataFrame:
    """Kept lease exports of shared feeds (client keys that have routing rules)."""
    feeds = inputs.rules.select(F.col("feed_key").alias("client_key"))
    return (
        export_dimension(inputs)
        .where(F.col("kind") == "lease")
        .join(feeds, "client_key", "left_semi")
    )


def _routed(rows: DataFrame, inputs: BillingInputs) -> DataFrame:
    rules = bounded_broadcast(feed_rule_sets(inputs.rules))
    joined = rows.join(
        rules,
        (rows["client_key"] == rules["feed_key"]) & (rows["kind"] == F.lit("lease")),
        "left",
    ).drop("feed_key")
    return with_targets(joined).drop("feed_rules")


def routed_sheet_rows(
    inputs: BillingInputs,
    exports: DataFrame | None = None,
    columns: Sequence[str] = ROW_COLUMNS,
) -> DataFrame:
    """Sheet rows of kept exports, exact repeats once, with ``targets``, ``is_feed`` and ``excluded``.

    Only lease rows are routed; equipment rows keep their export's key. ``exports`` gives the
    exports to read instead of all kept ones. Rows are routed where they are read, so that
    only ``columns`` of theirs are shuffled: counts need no contract names. NA text in
    ``lease_status`` and ``region`` becomes null.
    """
    dim = export_dimension(inputs) if exports is None else exports
    rows = inputs.rows.join(bounded_broadcast(dim), "export_id").withColumns(
        {c: na_to_null(F.col(c)) for c in ("lease_status", "region")}
    )
    routed = _routed(rows, inputs).select(
        "kind", "client_key", "export_id", "row_no", *columns, "reject_reason",
        "targets", "is_feed", "excluded",
    )
    return clustered(routed, inputs.rows.count(), "export_id", "row_no").distinct()


def staged_rows(
    inputs: BillingInputs,
    period: date,
    columns: Sequence[str] = ROW_COLUMNS,
    exports: DataFrame | None = None,
) -> DataFrame:
    """Staged rows plus ``source_key`` (the export's own key) and ``reject_reason``.

    ``columns`` and ``exports`` narrow them as in :func:`routed_sheet_rows`.
    """
    routed = routed_sheet_rows(inputs, exports, columns).withColumnRenamed("client_key", "source_key")
    return routed.select(
        F.lit(period).alias("period"),
        "kind",
        F.explode("targets").alias("client_key"),
        "export_id",
        "row_no",
        *columns,
        "source_key",
        "reject_reason",
    )


def stage_leases(inputs: BillingInputs, period: date) -> DataFrame:
    """The staged lease and equipment rows of ``period``, in the staged-table layout."""
    return staged_rows(inputs, period).select(*STAGED_COLUMNS)


def double_billed_contracts(inputs: BillingInputs) -> DataFrame:
    """Feed rows that routing sends to two or more billed keys."""
    return (
        routed_sheet_rows(inputs, feed_exports(inputs), ("contract_id", "contract_name"))
        .where(F.col("is_feed") & (F.size("targets") >= 2))
        .select("export_id", "row_no", "contract_id", "contract_name", "targets")
    )


def unrouted_contracts(inputs: BillingInputs) -> DataFrame:
    """Feed rows that match no prefix rule and that the remainder's exclusion drops."""
    return (
        routed_sheet_rows(inputs, feed_exports(inputs), ("contract_id", "contract_name"))
        .where(F.col("excluded"))
        .select(
            "export_id",
            "row_no",
            F.col("client_key").alias("feed_key"),
            "contract_id",
            "contract_name",
        )
    )


def export_reconciliation(inputs: BillingInputs) -> DataFrame:
    """Per kept export: sheet rows received, exact copies dropped, rows routed nowhere, and
    staged rows (a row routed to two keys is staged twice).

    ``sheet_rows - copies`` is the export's distinct rows, of which ``unrouted_rows`` reach
    no key. Copies share ``(export_id, row_no)`` and every value, so grouping on the pair
    and the keys it is routed to counts each row's copies with a hash aggregate; the rows are
    clustered on the pair, so a large export spreads over all tasks. A kept export without
    rows reports zeros.
    """
    dim = export_dimension(inputs).select("export_id", "client_key", "kind")
    routed = _routed(inputs.rows.join(bounded_broadcast(dim), "export_id"), inputs)
    distinct_rows = (
        clustered(routed.select("export_id", "row_no", "targets"), inputs.rows.count(), "export_id", "row_no")
        .groupBy("export_id", "row_no", "targets")
        .agg(F.count(F.lit(1)).alias("received"))
    )
    per_export = (
        distinct_rows.groupBy("export_id")
        .agg(
            F.sum("received").alias("sheet_rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.count_if(F.size("targets") == 0).alias("unrouted_rows"),
            F.sum(F.size("targets")).alias("staged_rows"),
        )
    )
    zero = F.lit(0).cast("bigint")
    return dim.join(per_export, "export_id", "left").select(
        "export_id",
        "client_key",
        "kind",
        F.coalesce(F.col("sheet_rows").cast("bigint"), zero).alias("sheet_rows"),
        F.coalesce((F.col("sheet_rows") - F.col("distinct_rows")).cast("bigint"), zero).alias(
            "copies"
        ),
        F.coalesce(F.col("unrouted_rows").cast("bigint"), zero).alias("unrouted_rows"),
        F.coalesce(F.col("staged_rows").cast("bigint"), zero).alias("staged_rows"),
    )
