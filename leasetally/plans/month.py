"""One billing month as a set of lazy DataFrames wired from the operators.

``MonthPlan`` builds each intermediate once (``cached_property``) and lets the jobs and
reports share them, so a job that needs staging, lines and the detail declares one Spark
plan. Jobs run only for the size checks behind broadcast hints, for reading the manifest's
latest arrival day when no date is given, and for writing the lease tally.

The lease tally (staged lease rows per client, status and region) feeds every count, line
and per-client check, often several of them in one query. Spark plans each use as its own
branch, with its own filters pushed down, so the branches would each scan and de-duplicate
the sheet rows. When the plan has an output root, the tally is therefore written once, as
the period's partition of ``lease_tally``, and read back: the sheet rows are read once per
query, and a lost executor recomputes from the written table.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, replace
from datetime import date, timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leasetally.functions import billing_period, previous_month_end
from leasetally.functions.periods import month_end
from leasetally.operators import (
    analysis,
    checks,
    counts,
    customers,
    exports,
    invoices,
    items,
    lines,
    reports,
    staging,
)
from leasetally.session import output_root
from leasetally.sources import sinks
from leasetally.sources.months import MonthTable
from leasetally.sources.tables import SCHEMAS, BillingInputs, load_inputs

AS_OF_CONF = "spark.leasetally.asOf"
AS_OF_VARIABLE = "LEASETALLY_AS_OF"
TALLY_TABLE = "lease_tally"
HISTORY_TABLE = "analysis_history"
TALLY_SCHEMA = (
    "client_key string, lease_status string, region string, regional boolean, "
    "domestic boolean, rejected boolean, rows bigint"
)


@dataclass(frozen=True)
class BillingMonth:
    """The run date and the two periods it implies."""

    as_of: date

    @property
    def period(self) -> date:
        """The month being billed."""
        return billing_period(self.as_of)

    @property
    def reviewed(self) -> date:
        """The month before, whose reviewed detail is the prior and the final report."""
        return previous_month_end(self.period)

    @property
    def next(self) -> "BillingMonth":
        """The month after, run on the day after it ends."""
        return BillingMonth(month_end(self.period + timedelta(days=1)) + timedelta(days=1))


def closed_months(spark: SparkSession, root: str) -> MonthTable:
    """The reviewed details of the months closed under ``root``."""
    return MonthTable(spark, os.path.join(root, HISTORY_TABLE), SCHEMAS[HISTORY_TABLE])


def resolve_month(spark: SparkSession, as_of: date | None = None) -> BillingMonth:
    """The month of the run date: ``as_of`` if given, else the ``spark.leasetally.asOf`` setting,
    else the environment variable ``LEASETALLY_AS_OF`` (both ``YYYY-MM-DD``).

    It is never taken from the data, where one late file would change the month billed.
    """
    if as_of is None:
        configured = spark.conf.get(AS_OF_CONF, None) or os.environ.get(AS_OF_VARIABLE)
        if not configured:
            raise ValueError(f"no run date: set {AS_OF_CONF} or {AS_OF_VARIABLE} to YYYY-MM-DD")
        as_of = date.fromisoformat(configured)
    return BillingMonth(as_of)


class MonthPlan:
    """Lazy DataFrames of one billing month over one set of inputs."""

    def __init__(
        self,
        inputs: BillingInputs,
        month: BillingMonth,
        staged: DataFrame | None = None,
        root: str | None = None,
        tally: DataFrame | None = None,
    ):
        """``staged`` replaces the staging step with an already written staged table, and
        ``tally`` the counts of the staged rows; ``root`` is the output folder where the
        lease tally is written (kept lazy if None).
        """
        self.inputs = inputs
        self.month = month
        self._staged = staged
        self.root = root
        if tally is not None:
            self.tally = tally

    @classmethod
    def open(cls, spark: SparkSession, tables_dir: str, as_of: date | None = None) -> "MonthPlan":
        """The month of the run date, compared with the closed months under the output root."""
        inputs, month, root = load_inputs(spark, tables_dir), resolve_month(spark, as_of), output_root(spark)
        history = closed_months(spark, root).over(inputs.history, before=month.period)
        return cls(replace(inputs, history=history), month, root=root)

    def with_staged(self, staged: DataFrame) -> "MonthPlan":
        """The same month over an already written staged table."""
        return MonthPlan(self.inputs, self.month, staged=staged, root=self.root)

    @property
    def period(self) -> date:
        return self.month.period

    @property
    def reviewed(self) -> date:
        return self.month.reviewed

    # Staging -----------------------------------------------------------------------------

    @cached_property
    def staged(self) -> DataFrame:
        """Staged rows with ``source_key`` and ``reject_reason`` kept for the checks."""
        if self._staged is not None:
            return self._staged
        return staging.staged_rows(self.inputs, self.period)

    @cached_property
    def stage_leases(self) -> DataFrame:
        return self.staged.select(*staging.STAGED_COLUMNS)

    def lease_rows(self, *columns: str) -> DataFrame:
        """Staged lease rows with the named sheet columns, for counts that need no others."""
        staged = self._staged
        if staged is None:
            staged = staging.staged_rows(self.inputs, self.period, columns)
        return staged.where(F.col("kind") == "lease")

    @cached_property
    def incomplete_exports(self) -> DataFrame:
        return exports.incomplete_exports(self.inputs.exports, self.inputs.regional)

    # Counts and lines ----------------------------------------------------------------------

    @cached_property
    def countable(self) -> DataFrame:
        return counts.countable_leases(self.lease_rows("lease_status", "region"), self.inputs.regional)

    @cached_property
    def tally(self) -> DataFrame:
        """The lease tally; written under the output root and read back when there is one."""
        tally = counts.lease_tally(self.lease_rows("lease_status", "region"), self.inputs.regional)
        if self.root is None:
            return tally
        folder = sinks.replace_period(tally, os.path.join(self.root, TALLY_TABLE), self.period)
        return tally.sparkSession.read.schema(TALLY_SCHEMA).parquet(folder)

    @cached_property
    def by_status(self) -> DataFrame:
        return counts.count_by_status(self.tally)

    @cached_property
    def by_status_region(self) -> DataFrame:
        return counts.count_by_status_region(self.tally)

    @cached_property
    def uncounted(self) -> DataFrame:
        return counts.uncounted_leases(self.countable)

    @cached_property
    def lookup(self) -> DataFrame:
        return customers.name_lookup(self.inputs.names)

    @cached_property
    def item_lines(self) -> DataFrame:
        return items.item_lines(self.inputs.items, self.lookup, self.period)

    @cached_property
    def item_rejects(self) -> DataFrame:
        return items.item_rejects(self.inputs.items)

    @cached_property
    def count_lines(self) -> DataFrame:
        return lines.count_lines(self.by_status, self.by_status_region, self.lookup, self.period)

    @cached_property
    def monthly_lines(self) -> DataFrame:
        return lines.monthly_lines(self.item_lines, self.count_lines)

    @cached_property
    def prior(self) -> DataFrame:
        return lines.roll_forward(self.inputs.history, self.period)

    # Detail --------------------------------------------------------------------------------

    def initial_analysis(self, ordered: bool = True) -> DataFrame:
        return analysis.initial_analysis(
            self.monthly_lines, self.prior, self.inputs.prices, self.period, ordered
        )

    # Exceptions ----------------------------------------------------------------------------

    @cached_property
    def unmapped_customers(self) -> DataFrame:
        return checks.unmapped_customers(
            counts.rows_per_client(self.tally), self.item_lines, self.lookup
        )

    @cached_property
    def unpriced_codes(self) -> DataFrame:
        return checks.unpriced_codes(self.monthly_lines, self.inputs.prices)

    def billing_exceptions(self) -> DataFrame:
        return checks.billing_exceptions(
            self.unmapped_customers,
            self.incomplete_exports,
            self.item_rejects,
            self.unpriced_codes,
            counts.uncounted_by_reason(self.tally),
        )

    def client_readiness(self) -> DataFrame:
        return checks.client_readiness(
            self.tally,
            self.inputs.names,
            self.lookup,
            self.count_lines,
            self.inputs.prices,
        )


class ReviewPlan:
    """The final report of one reviewed detail (any table with the detail's columns)."""

    def __init__(self, detail: DataFrame, period: date):
        self.detail = detail
        self.period = period

    @cached_property
    def rounded(self) -> DataFrame:
        keep = [c for c in ("row_no",) if c in self.detail.columns]
        return reports.rounded_detail(self.detail, keep)

    @cached_property
    def summary_rows(self) -> DataFrame:
        return reports.summary_rows(self.rounded)

    def summary(self, ordered: bool = True) -> DataFrame:
        return reports.summary(self.rounded, ordered=ordered)

    def customer_summary(self, ordered: bool = True) -> DataFrame:
        return reports.customer_summary(self.summary_rows, ordered=ordered)

    @cached_property
    def customer_rows(self) -> DataFrame:
        return reports.customer_rows(self.summary_rows)

    def invoice_lines(self) -> DataFrame:
        return invoices.invoice_lines(self.summary(ordered=True), self.period)


def reviewed_plan(plan: MonthPlan) -> ReviewPlan:
    """The final report of the month before ``plan``'s period, from the stored history."""
    return ReviewPlan(lines.reviewed_period(plan.inputs.history, plan.reviewed), plan.reviewed)
