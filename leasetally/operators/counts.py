"""Lease counts per billed client: by status, or by status and region for regional clients.

Counts run over staged lease rows of exports that were not rejected. They are grouped
aggregates with a partial (map-side) step, so the shuffle carries one row per client,
status and region per task, whatever the number of leases.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leasetally.operators.joins import bounded_broadcast

DOMESTIC_SUFFIX = " - Domestic"
INTERNATIONAL_SUFFIX = " - International"
_SLICE = 100_000  # rows of an export that stay together


def with_regional(staged: DataFrame, regional: DataFrame) -> DataFrame:
    """Adds ``domestic_regions`` (null for clients not billed by region)."""
    dim = bounded_broadcast(regional.select("client_key", "domestic_regions"))
    return staged.join(dim, "client_key", "left")


def countable_leases(staged: DataFrame, regional: DataFrame) -> DataFrame:
    """Staged lease rows of accepted, complete exports, with ``domestic_regions``."""
    leases = staged.where((F.col("kind") == "lease") & F.col("reject_reason").isNull())
    return with_regional(leases, regional)


def lease_tally(staged: DataFrame, regional: DataFrame, rows: Column | None = None) -> DataFrame:
    """One pass over the staged lease rows: row counts per client, status and region.

    ``regional`` marks clients billed by region, ``domestic`` their domestic regions and
    ``rejected`` rows of an export that cannot be counted. Every count and per-client check
    of the month derives from this small table, so the sheet rows are scanned and shuffled
    once (as partial aggregates), however many reports need counts. ``rows`` sums the counts
    where ``staged`` is already counted in part.
    """
    leases = with_regional(staged.where(F.col("kind") == "lease"), regional)
    return leases.groupBy(
        "client_key",
        "lease_status",
        "region",
        F.col("domestic_regions").isNotNull().alias("regional"),
        F.coalesce(F.array_contains("domestic_regions", F.col("region")), F.lit(False)).alias(
            "domestic"
        ),
        F.col("reject_reason").isNotNull().alias("rejected"),
    ).agg((F.count(F.lit(1)) if rows is None else rows).cast("bigint").alias("rows"))


def counted(tally: DataFrame) -> DataFrame:
    """Tally rows of exports that can be counted."""
    return tally.where(~F.col("rejected"))


def count_by_status(tally: DataFrame) -> DataFrame:
    return (
        counted(tally)
        .where(~F.col("regional") & F.col("lease_status").isNotNull())
        .groupBy("client_key", "lease_status")
        .agg(F.sum("rows").cast("bigint").alias("quantity"))
    )


def line_type(domestic: Column) -> Column:
    """The line type of a regional client's lease: its status, and whether it is domestic."""
    side = F.when(domestic, F.lit(DOMESTIC_SUFFIX)).otherwise(F.lit(INTERNATIONAL_SUFFIX))
    return F.concat(F.col("lease_status"), side)


def count_by_status_region(tally: DataFrame) -> DataFrame:
    lx_type = line_type(F.col("domestic"))
    return counted(tally).where(
        F.col("regional") & F.col("lease_status").isNotNull() & F.col("region").isNotNull()
    ).select(
        "client_key",
        "lease_status",
        "region",
        lx_type.alias("lx_type"),
        F.col("rows").cast("bigint").alias("quantity"),
    )


def _uncounted_reason(regional):
    return F.when(F.col("lease_status").isNull(), F.lit("no status")).when(
        regional & F.col("region").isNull(), F.lit("no region")
    )


def uncounted_by_reason(tally: DataFrame) -> DataFrame:
    """Rows no count includes, per client and reason."""
    return (
        counted(tally)
        .withColumn("reason", _uncounted_reason(F.col("regional")))
        .where(F.col("reason").isNotNull())
        .groupBy("client_key", "reason")
        .agg(F.sum("rows").cast("bigint").alias("rows"))
    )


def rows_per_client(tally: DataFrame) -> DataFrame:
    """Countable lease rows per client."""
    return counted(tally).groupBy("client_key").agg(F.sum("rows").cast("bigint").alias("rows"))


def uncounted_leases(countable: DataFrame) -> DataFrame:
    """Rows no count includes: no status, or a regional client's row with no region."""
    reason = _uncounted_reason(F.col("domestic_regions").isNotNull())
    return (
        countable.select("client_key", "export_id", "row_no", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def slice_of_export() -> Column:
    """Numbers the stretches of an export's rows that may go to tasks of their own."""
    return F.floor(F.col("row_no") / _SLICE)


def by_client(staged: DataFrame) -> DataFrame:
    """Deals out rows so that those of a client meet in one task, or in several if it has very many."""
    return staged.repartition("client_key", slice_of_export())


def approx_distinct_contracts(staged: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Per billed client: staged lease rows and a HyperLogLog++ estimate of distinct IDs.

    Each estimate takes its full size from the first row on, so a task should see few clients.
    """
    return (
        by_client(staged.where(F.col("kind") == "lease").select("client_key", "row_no", "contract_id"))
        .groupBy("client_key")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count("contract_id").alias("with_id"),
            F.approx_count_distinct("contract_id", relative_error).cast("double").alias(
                "approx_contracts"
            ),
        )
        .where(F.col("with_id") > 0)
        .drop("with_id")
    )


def repeated_contracts(staged_leases: DataFrame) -> DataFrame:
    """Contract IDs that appear on several rows of one export, so they are counted twice.

    Per billed key, export and contract ID: the number of rows and the first and last row
    numbers. Aggregates only, so a degenerate export (one ID on every row) stays one row.
    """
    return (
        staged_leases.where(F.col("contract_id").isNotNull())
        .groupBy("client_key", "export_id", "contract_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("row_no").alias("first_row"),
            F.max("row_no").alias("last_row"),
        )
        .where(F.col("rows") >= 2)
    )


def renumbered_stores(staged_leases: DataFrame) -> DataFrame:
    """Stores that a client lists under several contract ids, so they are billed several times.

    A store is an address and a start of lease; case and white space in addresses don't count.
    Rows are first counted per id, so a store on very many rows is no burden.
    """
    address = F.lower(F.trim(F.regexp_replace("property_address", r"(?U)\s+", " ")))
    per_id = (
        staged_leases.where("reject_reason is null and lease_status is not null and contract_id is not null and commencement_date is not null")
        .withColumn("address", address).where("address <> ''")
        .groupBy("client_key", "address", "commencement_date", "contract_id")
        .agg(F.min("property_address").alias("property_address"), F.count(F.lit(1)).alias("rows"))
    )
    return (
        per_id.groupBy("client_key", "address", "commencement_date")
        .agg(
            F.min("property_address").alias("property_address"),
            F.array_sort(F.collect_list("contract_id")).alias("contract_ids"), F.sum("rows").alias("rows"))
        .where(F.size("contract_ids") >= 2)
        .select("client_key", "property_address", "commencement_date", "contract_ids", "rows")
    )


def count_reconciliation(tally: DataFrame, count_lines: DataFrame) -> DataFrame:
    """Per billed key: countable rows, rows in a count, rows left uncounted, rows billed.

    ``staged_rows = counted_rows + uncounted_rows`` always holds; ``billed_rows`` is 0 for a
    key without a customer name, whose counts make no line.
    """
    regional = F.col("regional")
    in_count = F.col("lease_status").isNotNull() & (~regional | F.col("region").isNotNull())
    per_key = counted(tally).groupBy("client_key").agg(
        F.sum("rows").cast("bigint").alias("staged_rows"),
        F.sum(F.when(in_count, F.col("rows")).otherwise(0)).cast("bigint").alias("counted_rows"),
        F.sum(F.when(~in_count, F.col("rows")).otherwise(0)).cast("bigint").alias("uncounted_rows"),
    )
    billed = count_lines.groupBy("client_key").agg(
        F.sum("quantity").cast("bigint").alias("billed_rows")
    )
    return per_key.join(billed, "client_key", "left").select(
        "client_key",
        "staged_rows",
        "counted_rows",
        "uncounted_rows",
        F.coalesce("billed_rows", F.lit(0)).cast("bigint").alias("billed_rows"),
    )
