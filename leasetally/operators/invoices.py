"""Invoice upload lines for the accounting system, from a period's final summary.

Each summary line with a non-zero quantity becomes one invoice line billed as quantity ×
mean unit price. The external id is the period's ``YYMM`` and the first five characters of
the customer with spaces as underscores; other punctuation stays, so customers sharing
their first five characters share an id.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leasetally.functions import id_label, row_date_label

MEMO = "Lease Admin Services"
UPLOAD_COLUMNS = (
    "external_id",
    "date",
    "customer",
    "invoice_description",
    "memo",
    "quantity",
    "price",
)
# Header of the upload file, in column order.
UPLOAD_HEADER = (
    "External ID",
    "Date",
    "Customer",
    "Invoice_Description",
    "Memo",
    "Quantity",
    "Price",
)
ID_CHARACTERS = 5


def external_id(customer, period: date):
    short = F.substring(F.replace(customer, F.lit(" "), F.lit("_")), 1, ID_CHARACTERS)
    return F.concat(F.lit(id_label(period)), short)


def invoice_lines(summary: DataFrame, period: date, memo: str = MEMO) -> DataFrame:
    """Upload lines of ``period``: summary rows except the totals row and zero quantities."""
    return summary.where(~F.col("is_total") & (F.col("quantity") != 0)).select(
        external_id(F.col("customer"), period).alias("external_id"),
        F.lit(row_date_label(period)).alias("date"),
        "customer",
        "invoice_description",
        F.lit(memo).alias("memo"),
        "quantity",
        "price",
    )


def external_id_collisions(lines: DataFrame) -> DataFrame:
    """External ids carried by two or more distinct customers."""
    return (
        lines.groupBy("external_id")
        .agg(F.array_sort(F.collect_set("customer")).alias("customers"))
        .where(F.size("customers") >= 2)
    )
