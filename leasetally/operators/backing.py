"""The leases behind the bill: which contracts a line counts, and what each one costs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leasetally.functions import UNIT_PRICE, type_code
from leasetally.operators.analysis import price_lines
from leasetally.operators.counts import INTERNATIONAL_SUFFIX, countable_leases, line_type
from leasetally.operators.joins import bounded_broadcast


def invoice_backing(leases: DataFrame, regional: DataFrame, lookup: DataFrame, prior: DataFrame, prices: DataFrame) -> DataFrame:
    """One row for each billed lease and invoice description, with its share of the bill.

    ``leases`` are staged lease rows. A lease counts as often as the detail repeats its line:
    once for every prior line and price with the line's code. So ``times`` and ``amount`` add
    up to the quantity and total of the detail's lease lines. Leases without a price have no row.

    Names and price factors have a row per client or code and are broadcast once their size is
    checked; the leases themselves are not shuffled.
    """
    is_regional = F.col("domestic_regions").isNotNull()
    lx_type = F.when(is_regional, line_type(F.array_contains("domestic_regions", F.col("region")))).otherwise(F.col("lease_status"))
    suffix = F.when(is_regional & lx_type.endswith(INTERNATIONAL_SUFFIX), F.concat(F.lit(" - "), "region")).otherwise("")
    counted = (
        countable_leases(leases, regional).where(F.col("lease_status").isNotNull() & (~is_regional | F.col("region").isNotNull()))
        .join(bounded_broadcast(lookup), "client_key")
        .withColumn("lx_type_code", type_code(F.col("customer"), lx_type, suffix))
    )
    repeats = prior.groupBy("lx_type_code").agg(F.count(F.lit(1)).alias("repeats"))
    per_code = (
        price_lines(prices).where("invoice_description is not null").groupBy("lx_type_code", "invoice_description")
        .agg(F.count(F.lit(1)).alias("prices"), F.coalesce(F.sum("price"), F.lit(0)).alias("price"))
        .join(repeats, "lx_type_code", "left")
        .select(
            "lx_type_code", "invoice_description", (F.coalesce("repeats", F.lit(1)) * F.col("prices")).alias("times"),
            (F.coalesce("repeats", F.lit(1)) * F.col("price")).cast(UNIT_PRICE).alias("amount"))
    )
    return counted.join(bounded_broadcast(per_code), "lx_type_code").select(
        "customer", "invoice_description", "client_key", "export_id", "row_no", "contract_id", "contract_name",
        "lease_status", "times", "amount")
