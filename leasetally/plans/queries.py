"""Named queries over a folder of input tables, one function each.

Every function takes ``(spark, tables_dir)`` and returns a DataFrame. The billing month is
taken from the run date in the ``spark.leasetally.asOf`` setting or the environment variable
``LEASETALLY_AS_OF`` (see :func:`leasetally.plans.month.resolve_month`); the reviewed
month is the one before it. Queries whose result is a stored table of the month (staged
rows, the detail, the report tables, the exception tables, the upload) write it under the
output root (:func:`leasetally.session.output_root`) and return what was written.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from leasetally.operators import (
    analysis,
    backing,
    checks,
    counts,
    customers,
    exports,
    history,
    invoices,
    proposals,
    reports,
    staging,
)
from leasetally.operators.analysis import detail_order
from leasetally.operators.lines import LINE_COLUMNS, reviewed_period
from leasetally.plans import changes, jobs
from leasetally.plans.month import MonthPlan, ReviewPlan, reviewed_plan
from leasetally.session import output_root
from leasetally.sources.tables import load_inputs, read_table
from leasetally.sources.workbooks import files_in_table, ingest_workbooks


def _plan(spark: SparkSession, tables_dir: str) -> MonthPlan:
    return MonthPlan.open(spark, tables_dir)


# The manifest ------------------------------------------------------------------------------


def count_lease_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exports.count_lease_exports(load_inputs(spark, tables_dir).exports)


def billing_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exports.export_billing_periods(load_inputs(spark, tables_dir).exports)


def superseded_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exports.superseded_exports(load_inputs(spark, tables_dir).exports)


def reject_incomplete_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Written as the period's exception table."""
    plan = _plan(spark, tables_dir)
    return _written_exception(spark, plan, "reject_incomplete_exports")


# Staging -----------------------------------------------------------------------------------


def stage_leases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the period's staged rows (replacing the period) and returns them."""
    plan = _plan(spark, tables_dir)
    root = output_root(spark)
    jobs.write_staged(plan, root)
    return jobs.read_staged(spark, root, plan.period).select(*staging.STAGED_COLUMNS)


def double_billed_contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.double_billed_contracts(load_inputs(spark, tables_dir))


def unrouted_contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.unrouted_contracts(load_inputs(spark, tables_dir))


def export_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per kept export: every sheet row is a copy, routed nowhere, or staged under a key."""
    return staging.export_reconciliation(load_inputs(spark, tables_dir))


def uncounted_leases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _plan(spark, tables_dir).uncounted


def approx_distinct_contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.approx_distinct_contracts(_plan(spark, tables_dir).lease_rows("contract_id"))


def client_readiness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _plan(spark, tables_dir).client_readiness()


def lease_tally(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The month's staged lease rows per client, status and region, with the regional,
    domestic and rejected flags: the table every count and client check reads."""
    return _plan(spark, tables_dir).tally


def repeated_contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contracts pasted on several rows of one export (each row is counted and billed)."""
    return counts.repeated_contracts(_plan(spark, tables_dir).lease_rows("contract_id"))


def count_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per billed key: every countable lease row is either counted or reported uncounted."""
    plan = _plan(spark, tables_dir)
    return counts.count_reconciliation(plan.tally, plan.count_lines)


# Counts and lines --------------------------------------------------------------------------


def count_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _plan(spark, tables_dir).by_status


def count_by_status_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _plan(spark, tables_dir).by_status_region


def item_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _plan(spark, tables_dir).item_lines.drop("customer_file_name")


def item_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Written as the period's exception table."""
    return _written_exception(spark, _plan(spark, tables_dir), "item_rejects")


def monthly_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _plan(spark, tables_dir).monthly_lines.select(*LINE_COLUMNS)


def unmapped_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Written as the period's exception table."""
    return _written_exception(spark, _plan(spark, tables_dir), "unmapped_customers")


def renamed_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.renamed_customers(load_inputs(spark, tables_dir).names)


def merged_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.merged_customers(load_inputs(spark, tables_dir).names)


def roll_forward(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _plan(spark, tables_dir).prior


# The detail --------------------------------------------------------------------------------


def initial_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the detail as the period's partition, with the exception tables."""
    plan = _plan(spark, tables_dir)
    root = output_root(spark)
    jobs.write_initial_analysis(plan, root)
    return detail_order(jobs.read_detail(spark, root, plan.period))


def unpriced_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Written as the period's exception table."""
    return _written_exception(spark, _plan(spark, tables_dir), "unpriced_codes")


def repeated_type_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    plan = _plan(spark, tables_dir)
    return checks.repeated_type_codes(plan.monthly_lines, plan.prior, plan.inputs.prices)


def conflicting_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.conflicting_prices(load_inputs(spark, tables_dir).prices)


def unused_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    plan = _plan(spark, tables_dir)
    return checks.unused_prices(plan.inputs.prices, plan.monthly_lines, plan.prior)


def discontinued_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    plan = _plan(spark, tables_dir)
    return checks.discontinued_lines(plan.prior, plan.monthly_lines)


def new_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    plan = _plan(spark, tables_dir)
    return checks.new_lines(plan.monthly_lines, plan.prior)


def price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    plan = _plan(spark, tables_dir)
    return checks.price_changes(plan.monthly_lines, plan.prior, plan.inputs.prices)


def price_proposals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price lines that this month's unpriced codes may need."""
    plan = _plan(spark, tables_dir)
    return proposals.price_proposals(
        plan.unpriced_codes, plan.inputs.names, plan.lookup, plan.inputs.prices, plan.inputs.history, plan.period)


def key_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known client keys that an unknown one may be a misspelling of."""
    plan = _plan(spark, tables_dir)
    return proposals.key_suggestions(plan.unmapped_customers, plan.lookup)


def invoice_backing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The leases behind every billed line of the month, with what each one costs."""
    plan = _plan(spark, tables_dir)
    leases = plan.lease_rows("contract_id", "contract_name", "lease_status", "region")
    return backing.invoice_backing(leases, plan.inputs.regional, plan.lookup, plan.prior, plan.inputs.prices)


def billing_exceptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Written as the period's exception table."""
    return _written_exception(spark, _plan(spark, tables_dir), "billing_exceptions")


def _written_exception(spark: SparkSession, plan: MonthPlan, name: str) -> DataFrame:
    root = output_root(spark)
    jobs.write_exceptions(plan, root, [name])
    return jobs.read_exceptions(spark, root, name, plan.period)


# The reviewed month ------------------------------------------------------------------------


def _review(spark: SparkSession, tables_dir: str) -> ReviewPlan:
    return reviewed_plan(_plan(spark, tables_dir))


def final_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the three report tables of the reviewed month and returns its summary."""
    review = _review(spark, tables_dir)
    root = output_root(spark)
    jobs.write_final_report(review, root)
    return jobs.summary_order(jobs.read_report(spark, root, "summary", review.period))


def final_customer_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the customer summary table of the reviewed month's report."""
    review = _review(spark, tables_dir)
    root = output_root(spark)
    jobs.write_final_report(review, root, ["customer_summary"])
    table = jobs.read_report(spark, root, "customer_summary", review.period)
    return table.orderBy("is_total", "customer")


def final_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the rounded detail table of the reviewed month's report."""
    review = _review(spark, tables_dir)
    root = output_root(spark)
    jobs.write_final_report(review, root, ["detail"])
    return jobs.read_report(spark, root, "detail", review.period).orderBy("row_no")


def invoice_upload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes ``MMYY_invoice_upload.csv`` for the reviewed month and reads it back."""
    review = _review(spark, tables_dir)
    root = output_root(spark)
    path = jobs.write_invoice_upload(review.summary(ordered=False), review.period, root)
    return jobs.read_invoice_upload(spark, path)


def invoice_total_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.invoice_total_mismatch(_review(spark, tables_dir).summary_rows)


def external_id_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    review = _review(spark, tables_dir)
    return invoices.external_id_collisions(review.invoice_lines())


def largest_variances(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.largest_variances(_review(spark, tables_dir).customer_rows)


def recalculate_reviewed(spark: SparkSession, tables_dir: str) -> DataFrame:
    plan = _plan(spark, tables_dir)
    reviewed = reviewed_period(plan.inputs.history, plan.reviewed)
    return analysis.recalculated(reviewed).orderBy("is_total", "row_no")


def reviewed_total_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.reviewed_total_mismatches(load_inputs(spark, tables_dir).history)


# Every reviewed month ----------------------------------------------------------------------


def customer_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    reviewed = _plan(spark, tables_dir).inputs.history
    rounded = reports.rounded_detail(reviewed, ["period"])
    rows = reports.summary_rows(rounded, ["period"])
    return reports.customer_rows(rows, ["period"]).drop("is_total")


def restated_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reviewed month compared with the month before, after corrections to either."""
    return history.restated_history(_plan(spark, tables_dir).inputs.history)


def price_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From when to when each line was billed at which price."""
    return history.price_timeline(_plan(spark, tables_dir).inputs.history)


def summary_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the summary of every reviewed month, partitioned by period."""
    return jobs.write_summaries(_plan(spark, tables_dir).inputs.history, output_root(spark))


# The whole month ---------------------------------------------------------------------------


def monthly_billing_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stages, analyses, reports and writes the upload of the month, unattended."""
    return jobs.monthly_billing_run(spark, tables_dir, output_root(spark))



# The next month ----------------------------------------------------------------------------


def contract_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The contracts behind each changed lease count of the month whose files were received."""
    last = _plan(spark, tables_dir)
    return changes.contract_changes(last, _received_month(last, _received_files(spark, tables_dir)), last.root)


def renumbered_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores that the received exports list under several contract ids."""
    month = _received_month(_plan(spark, tables_dir), _received_files(spark, tables_dir))
    return counts.renumbered_stores(month.lease_rows("contract_id", "lease_status", "region", "property_address", "commencement_date"))


def _received_month(last: MonthPlan, files: DataFrame) -> MonthPlan:
    """The month after ``last``, with the exports received for it."""
    received, rows = ingest_workbooks(files, last.root)
    return MonthPlan(replace(last.inputs, exports=received, rows=rows), last.month.next)


def supplementary_invoice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What exports received after the run date add to, change in or take from the month's invoice."""
    plan = _plan(spark, tables_dir)
    return changes.supplementary_invoice(plan, billed_until=plan.month.as_of + timedelta(days=1))


def _received_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return files_in_table(read_table(spark, tables_dir, "received_files"))


def scan_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manifest of the received files, with whether each could be read."""
    return ingest_workbooks(_received_files(spark, tables_dir), output_root(spark))[0]


def workbook_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sheet rows of all received workbooks that could be read."""
    return ingest_workbooks(_received_files(spark, tables_dir), output_root(spark))[1]


def close_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The analysis history with the month's detail, taken as reviewed, in it."""
    plan, root = _plan(spark, tables_dir), output_root(spark)
    jobs.write_initial_analysis(plan, root)
    return jobs.close_month(plan, root)


def monthly_run_from_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closes the month and writes the next one's detail from the files received for it."""
    plan, root = _plan(spark, tables_dir), output_root(spark)
    jobs.write_initial_analysis(plan, root)
    return detail_order(jobs.next_month_from_files(plan, _received_files(spark, tables_dir), root))
