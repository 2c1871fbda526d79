"""The four monthly jobs and the unattended whole-month run.

Each job writes the tables of one period under an output root and replaces only that
period, so a rerun (after a stop, or after an input was corrected) gives the same outputs
as one clean run and leaves other periods untouched. A job reads back what the previous
job wrote instead of recomputing it, which also cuts the lineage: a lost executor only
recomputes from the last written table.

Layout under the root::

    staged_leases/period=P/run-N/kind=K/client=C/      staged sheet rows
    initial_analysis/period=P/run-N/                   the priced detail
    exceptions/<name>/period=P/run-N/                  one folder per exception table
    final_report/<customer_summary|summary|detail>/period=R/run-N/
    invoice_upload/period=R/run-N/MMYY_invoice_upload.csv
    analysis_history/run-N/month=P/                    the closed month, next month's prior
    analysis_history/commits/                          which run of each closed month counts

Every run writes folders of its own; the latest finished one counts. Earlier ones stay until
the data team removes them, so a result that is still in use never changes.
"""

from __future__ import annotations

import os
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leasetally.functions import upload_label
from leasetally.operators import reports
from leasetally.operators.analysis import DETAIL_COLUMNS
from leasetally.operators.invoices import UPLOAD_COLUMNS, UPLOAD_HEADER, invoice_lines
from leasetally.operators.lines import history_rows
from leasetally.plans.month import MonthPlan, ReviewPlan, closed_months
from leasetally.sources import sinks
from leasetally.sources.csv_inputs import list_faults, received_additional_items, received_customer_names
from leasetally.sources.months import MonthTable
from leasetally.sources.workbooks import PRICE_SHEET, REVIEW_SHEET, ingest_workbooks, sheet_table

STAGED_TABLE = "staged_leases"
DETAIL_TABLE = "initial_analysis"
EXCEPTIONS = "exceptions"
FINAL_REPORT = "final_report"
UPLOAD_TABLE = "invoice_upload"
SUMMARIES = "summary_by_period"

# Stored layout of staged rows; ``source_key`` and ``reject_reason`` serve the checks.
STAGED_SCHEMA = T.StructType(
    [
        T.StructField("export_id", T.LongType()),
        T.StructField("row_no", T.LongType()),
        T.StructField("contract_id", T.StringType()),
        T.StructField("contract_name", T.StringType()),
        T.StructField("lease_status", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("source_key", T.StringType()),
        T.StructField("reject_reason", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("client_key", T.StringType()),
    ]
)


def table_dir(root: str, *parts: str) -> str:
    return os.path.join(root, *parts)


# Staging ---------------------------------------------------------------------------------


def write_staged(plan: MonthPlan, root: str) -> str:
    """Stages the month's exports as the whole period partition of the staged table.

    Departed clients vanish on a rerun because the period is replaced as a whole. The key
    is also stored in the files, since folder names cannot hold an empty one.
    Equipment rows are staged under ``kind=equipment`` and never billed. Inputs are read only.
    """
    return sinks.replace_period(
        plan.staged.withColumn("client", F.col("client_key")),
        table_dir(root, STAGED_TABLE),
        plan.period,
        ("kind", "client"),
    )


def read_staged(spark: SparkSession, root: str, period: date) -> DataFrame:
    """The staged rows of ``period``, with the stored extra columns."""
    folder = sinks.current_run(spark, table_dir(root, STAGED_TABLE), period)
    return (
        spark.read.schema(STAGED_SCHEMA).parquet(folder).drop("client").withColumn("period", F.lit(period))
    )


# Initial analysis ------------------------------------------------------------------------


EXCEPTION_TABLES = (
    "unmapped_customers",
    "reject_incomplete_exports",
    "item_rejects",
    "unpriced_codes",
    "billing_exceptions",
)


def exception_table(plan: MonthPlan, name: str) -> DataFrame:
    """One exception table of the month; only the named table's plan is built."""
    if name == "billing_exceptions":
        return plan.billing_exceptions()
    if name == "reject_incomplete_exports":
        return plan.incomplete_exports
    return getattr(plan, name)


def write_exceptions(plan: MonthPlan, root: str, names=EXCEPTION_TABLES) -> dict[str, str]:
    return {
        name: sinks.replace_period(
            exception_table(plan, name), table_dir(root, EXCEPTIONS, name), plan.period
        )
        for name in names
    }


def read_exceptions(spark: SparkSession, root: str, name: str, period: date) -> DataFrame:
    folder = sinks.current_run(spark, table_dir(root, EXCEPTIONS, name), period)
    return spark.read.parquet(folder)


def write_initial_analysis(plan: MonthPlan, root: str) -> str:
    """Writes the detail as the ``period`` partition, in report order, and the exceptions.

    The six tables share the month's lease tally and lines, both line-level (one row per
    client, status and region). The tally is a written table when the plan has an output
    root; both are also kept in memory for the duration of the writes, so no table
    recomputes them.
    """
    shared = [plan.tally.persist(), plan.monthly_lines.persist()]
    try:
        detail = plan.initial_analysis(ordered=True)
        path = sinks.replace_period(detail, table_dir(root, DETAIL_TABLE), plan.period)
        write_exceptions(plan, root)
    finally:
        for df in shared:
            df.unpersist()
    return path


def read_detail(spark: SparkSession, root: str, period: date) -> DataFrame:
    folder = sinks.current_run(spark, table_dir(root, DETAIL_TABLE), period)
    return spark.read.parquet(folder).select(*DETAIL_COLUMNS, "is_total")


# Final analysis and upload ---------------------------------------------------------------

REPORT_SHEETS = ("customer_summary", "summary", "detail")


def write_final_report(review: ReviewPlan, root: str, sheets=REPORT_SHEETS) -> dict[str, str]:
    """Writes the report tables of the reviewed period (all three by default)."""
    tables = {
        "customer_summary": lambda: review.customer_summary(ordered=True),
        "summary": lambda: review.summary(ordered=True),
        "detail": lambda: review.rounded,
    }
    return {
        name: sinks.replace_period(tables[name](), table_dir(root, FINAL_REPORT, name), review.period)
        for name in sheets
    }


def read_report(spark: SparkSession, root: str, sheet: str, period: date) -> DataFrame:
    folder = sinks.current_run(spark, table_dir(root, FINAL_REPORT, sheet), period)
    return spark.read.parquet(folder)


def summary_order(df: DataFrame) -> DataFrame:
    return df.orderBy("is_total", "customer", "invoice_description")


def write_invoice_upload(summary: DataFrame, period: date, root: str) -> str:
    """Writes ``MMYY_invoice_upload.csv`` for ``period`` from its final summary.

    One task sorts and writes the lines, so the file keeps their order.
    """
    in_order = summary.repartition(1).sortWithinPartitions("is_total", "customer", "invoice_description")
    lines = invoice_lines(in_order, period).select(*UPLOAD_COLUMNS)
    folder = sinks.run_folder(table_dir(root, UPLOAD_TABLE), period)
    return sinks.write_single_csv(
        lines, folder, f"{upload_label(period)}_invoice_upload.csv", UPLOAD_HEADER
    )


def read_invoice_upload(spark: SparkSession, path: str) -> DataFrame:
    """Reads an upload CSV back with the upload column names and types."""
    schema = ", ".join(
        f"`{h}` {t}"
        for h, t in zip(
            UPLOAD_HEADER,
            ("string", "string", "string", "string", "string", "bigint", "decimal(18,2)"),
        )
    )
    df = (
        spark.read.schema(schema)
        .options(**{k: v for k, v in sinks.CSV_OPTIONS.items() if k != "emptyValue"})
        .option("multiLine", "true")
        .csv(path)
    )
    return df.toDF(*UPLOAD_COLUMNS)


# Whole month -----------------------------------------------------------------------------


def monthly_billing_run(
    spark: SparkSession, tables_dir: str, root: str, as_of: date | None = None
) -> DataFrame:
    """Runs a month from raw exports to the invoice upload with no review in between.

    Steps, each writing the period's tables: staging; the initial analysis of P with its
    exception tables; the final report of that detail, standing in for a reviewed one;
    the upload file of P. Returns the invoice lines of P.
    """
    plan = MonthPlan.open(spark, tables_dir, as_of)
    period = plan.period
    write_staged(plan, root)
    staged = plan.with_staged(read_staged(spark, root, period))
    write_initial_analysis(staged, root)
    review = ReviewPlan(read_detail(spark, root, period), period)
    write_final_report(review, root)
    summary = read_report(spark, root, "summary", period)
    write_invoice_upload(summary, period, root)
    return invoice_lines(summary_order(summary), period)


def write_summaries(history: DataFrame, root: str) -> DataFrame:
    """Writes the summary of every month in ``history`` and returns those of its months.

    Each month is replaced on its own, so ``history`` may hold just the ones to compute again.
    """
    columns = ("period", *reports.SUMMARY_KEYS, *reports.MEASURES, "is_total")
    rounded = reports.rounded_detail(history, ["period"])
    rows = reports.summary(rounded, ["period"], ordered=False).select(*columns)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    table = MonthTable(history.sparkSession, table_dir(root, SUMMARIES), schema)
    written = table.replace(rows)
    return table.read().where(F.col("period").isin(written))


def staged_month(plan: MonthPlan, root: str) -> MonthPlan:
    """Writes the month's staged rows and returns the month over what was written."""
    write_staged(plan, root)
    return plan.with_staged(read_staged(plan.inputs.history.sparkSession, root, plan.period))


def close_month(plan: MonthPlan, root: str) -> DataFrame:
    """Carries the period's written detail into the history and returns the whole history.

    Later sessions over the same ``root`` compare the next month with it. Only the period's
    own rows are replaced; a stop midway leaves the earlier ones in force.
    """
    history, period = plan.inputs.history, plan.period
    detail = read_detail(history.sparkSession, root, period)
    last = history.agg(F.max("row_no")).first()[0] or 0
    closed = closed_months(history.sparkSession, root)
    closed.replace(history_rows(detail, last).withColumn("period", F.lit(period)))
    return closed.over(history, before=period + timedelta(days=1))


def next_month_from_files(plan: MonthPlan, files: DataFrame, root: str) -> DataFrame:
    """Closes ``plan``'s month, then writes the next one's detail from its received files.

    ``files`` holds workbooks and CSV lists. Prices, routing rules and regional clients stay
    those of ``plan``. Files that cannot be read are reported with the month's exceptions.
    """
    exports, rows = ingest_workbooks(files, root)
    inputs = replace(
        plan.inputs, exports=exports, rows=rows, names=received_customer_names(files),
        items=received_additional_items(files), history=close_month(plan, root),
    )
    month = staged_month(MonthPlan(inputs, plan.month.next, root=root), root)
    unread = exports.where("status = 'unreadable'").select("export_id", "path", F.col("status").alias("reason"))
    faults = unread.unionByName(list_faults(files))
    sinks.replace_period(faults, table_dir(root, EXCEPTIONS, "unreadable_files"), month.period)
    write_initial_analysis(month, root)
    return read_detail(files.sparkSession, root, month.period)


def month_from_workbooks(plan: MonthPlan, prices: DataFrame, review: DataFrame, root: str) -> DataFrame:
    """Bills the reviewed month from its workbook, then writes this month's detail against it.

    ``prices`` and ``review`` are files with the office's own workbooks: the price list, and the
    detail of the month before ``plan``'s as it was corrected by hand. Nothing else about
    prices or earlier months is used.
    """
    spark, reviewed = review.sparkSession, plan.reviewed
    detail = sheet_table(review, REVIEW_SHEET).withColumn("period", F.lit(reviewed))
    path = sinks.replace_period(detail, table_dir(root, "reviewed_details"), reviewed)
    detail = spark.read.schema(detail.drop("period").schema).parquet(path).withColumn("period", F.lit(reviewed))
    write_final_report(ReviewPlan(detail, reviewed), root)
    write_invoice_upload(read_report(spark, root, "summary", reviewed), reviewed, root)

    inputs = replace(plan.inputs, prices=sheet_table(prices, PRICE_SHEET), history=detail)
    write_initial_analysis(MonthPlan(inputs, plan.month, root=root), root)
    return read_detail(spark, root, plan.period)
