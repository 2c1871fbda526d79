"""The export manifest: which received files are staged, under which client and kind.

One manifest row stands for one file. A file is accepted when its name ends in ``.xlsx``, it
is not an editor lock file (``~$``) and its title cell could be read. The client key and the
kind come from the title. Per client and kind only the newest accepted file is kept, so a
client that sends its export twice is billed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leasetally.functions import billing_period_col, client_key_from_title, export_kind, file_name

LOCK_FILE_PREFIX = "~$"
WORKBOOK_SUFFIX = ".xlsx"
LEASE_STATUS_COLUMN = "Lease Status"
REGION_COLUMN = "Region"


def is_accepted(exports: DataFrame):
    name = file_name(exports["path"])
    return (
        name.endswith(WORKBOOK_SUFFIX)
        & ~name.startswith(LOCK_FILE_PREFIX)
        & exports["title"].isNotNull()
    )


def classified_exports(exports: DataFrame) -> DataFrame:
    """Every manifest row with ``accepted``, ``client_key`` and ``kind``."""
    return exports.select(
        "export_id",
        "path",
        "modified",
        "header",
        F.coalesce(is_accepted(exports), F.lit(False)).alias("accepted"),
        client_key_from_title(exports["title"]).alias("client_key"),
        export_kind(exports["title"]).alias("kind"),
    )


def accepted_exports(exports: DataFrame) -> DataFrame:
    return classified_exports(exports).where("accepted").drop("accepted")


def kept_exports(exports: DataFrame) -> DataFrame:
    """One row per (client_key, kind): the export with the latest ``modified``, ties by path.

    A grouped ``max`` over a struct picks the winner with a partial aggregate, no sort.
    """
    latest = F.max(F.struct("modified", "path", "export_id", "header")).alias("kept")
    return (
        accepted_exports(exports)
        .groupBy("client_key", "kind")
        .agg(latest)
        .select(
            "client_key",
            "kind",
            F.col("kept.export_id").alias("export_id"),
            F.col("kept.modified").alias("modified"),
            F.col("kept.path").alias("path"),
            F.col("kept.header").alias("header"),
        )
    )


def superseded_exports(exports: DataFrame) -> DataFrame:
    """Accepted exports that a newer export of the same client and kind replaces."""
    kept = kept_exports(exports).select(
        "client_key", "kind", F.col("export_id").alias("kept_export_id")
    )
    return (
        accepted_exports(exports)
        .join(kept, ["client_key", "kind"])
        .where(F.col("export_id") != F.col("kept_export_id"))
        .select("export_id", "client_key", "kind", "modified", "kept_export_id")
    )


def count_lease_exports(exports: DataFrame) -> DataFrame:
    """Files received this month by kind, as the staging step reports them."""
    c = classified_exports(exports)
    accepted_lease = F.col("accepted") & (F.col("kind") == "lease")
    return c.agg(
        F.count_if(accepted_lease).alias("lease_files"),
        F.count_if(F.col("accepted") & (F.col("kind") == "equipment")).alias("equipment_files"),
        F.count_distinct(F.when(accepted_lease, F.col("client_key"))).alias("lease_clients"),
        F.count_if(~F.col("accepted")).alias("ignored_files"),
    )


def export_billing_periods(exports: DataFrame) -> DataFrame:
    """The period a run on each export's arrival day would bill."""
    return exports.select(
        "export_id", "modified", billing_period_col(F.col("modified")).alias("period")
    )


def _header_has(name: str):
    return F.coalesce(F.array_contains("header", name), F.lit(False))


def reject_reason(kept: DataFrame, regional: DataFrame) -> DataFrame:
    """Adds ``reject_reason`` to kept exports: why a lease export cannot be counted.

    ``Lease Status`` is always needed and ``Region`` for regional clients. A null header
    lacks every column. Equipment exports are never counted, so they get no reason.
    """
    regional_keys = regional.select("client_key", F.lit(True).alias("is_regional"))
    reason = F.when(F.col("kind") != F.lit("lease"), F.lit(None).cast("string")).when(
        ~_header_has(LEASE_STATUS_COLUMN), F.lit("missing Lease Status")
    ).when(F.col("is_regional") & ~_header_has(REGION_COLUMN), F.lit("missing Region"))
    return kept.join(regional_keys, "client_key", "left").withColumn("reject_reason", reason)


def incomplete_exports(exports: DataFrame, regional: DataFrame) -> DataFrame:
    """Kept lease exports whose header lacks a column that counting needs.

    Rows of these exports are counted nowhere.
    """
    return (
        reject_reason(kept_exports(exports), regional)
        .where(F.col("reject_reason").isNotNull())
        .select("export_id", "client_key", F.col("reject_reason").alias("reason"))
    )
