"""What changed between two months, or between two runs of one month, and why."""

from __future__ import annotations

import os
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leasetally.operators import counts, staging
from leasetally.operators.joins import bounded_broadcast
from leasetally.operators.spread import clustered
from leasetally.plans.month import MonthPlan, ReviewPlan
from leasetally.sources import sinks

CONTRACT = ("client_key", "contract_id", "lease_status")


def _written(df: DataFrame, root: str, name: str) -> DataFrame:
    """``df`` as read back from a new folder, so that its uses do not each compute it."""
    folder = os.path.join(root, name, sinks.run_scoped_name("run"))
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


# Contracts behind changed counts -----------------------------------------------------------


def _countable(plan: MonthPlan, name: str) -> DataFrame:
    """Countable lease rows by contract and status, each a 1 in the column ``name``."""
    rows = plan.lease_rows("contract_id", "lease_status").where("reject_reason is null")
    return rows.select(*CONTRACT, counts.slice_of_export().alias("slice"), F.lit(1).alias(name))


def _contract_counts(last: MonthPlan, now: MonthPlan) -> DataFrame:
    """``last_quantity`` and ``quantity`` of every contract and status.

    There are about as many contracts as rows, so the number of tasks grows with the rows. They are
    added up slice by slice first: an id that a client has on very many rows is no task's burden.
    """
    both = _countable(last, "last_quantity").unionByName(_countable(now, "quantity"), allowMissingColumns=True)
    total = last.inputs.rows.count() + now.inputs.rows.count()
    quantities = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("last_quantity", "quantity")]
    for keys in ((*CONTRACT, "slice"), CONTRACT):
        both = clustered(both, total, *keys).groupBy(*keys).agg(*quantities)
    return both


def contract_changes(last: MonthPlan, now: MonthPlan, root: str) -> DataFrame:
    """Contracts counted more or less often than last month, per client, contract and status.

    Both months' rows go through one aggregate, so nothing is joined but the list of clients: those that only one
    month has are new or gone as a whole, and left out. A contract that changed status gives a
    row for the old and one for the new status. Rows without a status are in no count.
    """
    compared = _written(_contract_counts(last, now), root, "contract_counts")
    clients = (
        compared.groupBy("client_key").agg(F.max("last_quantity").alias("last"), F.max("quantity").alias("now"))
        .where("last > 0 and now > 0").select("client_key")
    )
    changed = compared.where("lease_status is not null and quantity <> last_quantity")
    return changed.join(bounded_broadcast(clients), "client_key", "left_semi")


# Invoice lines changed by late exports -----------------------------------------------------


def _invoice_lines(plan: MonthPlan, exports: DataFrame, per_export: DataFrame) -> DataFrame:
    """The month's invoice lines if ``exports`` are all that was received."""
    inputs = replace(plan.inputs, exports=exports)
    kept = staging.export_dimension(inputs).select("export_id", "reject_reason")
    tally = counts.lease_tally(per_export.join(kept, "export_id"), inputs.regional, F.sum("rows"))
    month = MonthPlan(inputs, plan.month, tally=tally)
    lines = ReviewPlan(month.initial_analysis(ordered=False), plan.period).invoice_lines()
    return lines.select("customer", "invoice_description", "quantity", "price")


def supplementary_invoice(plan: MonthPlan, billed_until: date) -> DataFrame:
    """Invoice lines to add, change or withdraw after exports that came once the month was billed.

    The month was billed from the exports modified before ``billed_until``; of those, the
    newest of each client counted then, even if a later one has replaced it. Sheet rows are
    counted once per export for both runs, which then differ only in the exports they keep.
    """
    everything = plan.inputs.exports
    known = everything.where(F.col("modified") < F.lit(billed_until).cast("timestamp_ntz"))
    dimension = lambda exports: staging.export_dimension(replace(plan.inputs, exports=exports))
    either = dimension(known).unionByName(dimension(everything)).distinct()
    rows = staging.staged_rows(plan.inputs, plan.period, ("lease_status", "region"), exports=either)
    per_export = _written(
        rows.where("kind = 'lease'").groupBy("export_id", "kind", "client_key", "lease_status", "region")
        .agg(F.count(F.lit(1)).alias("rows")), plan.root, "export_tally")

    keys = ["customer", "invoice_description"]
    first = _invoice_lines(plan, known, per_export).withColumnsRenamed({"quantity": "first_quantity", "price": "first_price"})
    compared = first.withColumn("billed", F.lit(True)).join(
        _invoice_lines(plan, everything, per_export).withColumn("due", F.lit(True)), keys, "full")
    change = F.when(F.col("billed").isNull(), "added").when(F.col("due").isNull(), "withdrawn").otherwise("changed")
    same = F.col("billed") & F.col("due") & (F.col("first_quantity") == F.col("quantity")) & (F.col("first_price") == F.col("price"))
    return compared.where(~F.coalesce(same, F.lit(False))).select(
        *keys, change.alias("change"), "first_quantity", "first_price", "quantity", "price")
