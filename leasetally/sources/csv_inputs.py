"""Readers of the hand-maintained lists kept as CSV files.

The lists are typed by people: the customer name list has no header, the other two have one.
With a header, columns are found by its names, so their order and further columns don't matter.
Every value is text as typed, with quoted commas, doubled quotes and line breaks read as such;
typed values are cast later with ``try_cast``, and missing markers (``N/A``, ``NULL``, ...) are
recognised where billing reads a field.

A list is one file or many, in a folder or among received files. Lines are numbered by file,
then by their place in it. Only the order matters (the last line of a key wins).
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leasetally.sources.workbooks import files_in_folder

_LINES_OF_A_FILE = 1 << 32


@dataclass(frozen=True)
class ListKind:
    """A kind of list: what its files are called, and its columns by header, if it has one."""

    file_name: str
    columns: tuple[str, ...]
    headers: tuple[str, ...] = ()


CUSTOMER_NAMES = ListKind("customer_names.csv", ("client_key", "customer"))
ADDITIONAL_ITEMS = ListKind(
    "additional_invoice_items.csv",
    ("customer_file_name", "description", "quantity"),
    ("Customer_File_Name", "Description", "Quantity"),
)
PRICES = ListKind(
    "price_matrix.csv",
    ("lx_type_code", "invoice_description", "price"),
    ("Lx_Type_Code", "Invoice_Description", "Price"),
)


def parsed_list(content: bytes | None, kind: ListKind) -> tuple[list[list[str | None]], str | None]:
    """A file's lines in the order of the kind's columns, and what is wrong with the file if anything.

    Blank lines are skipped, and empty values are null. A file with a fault is read as far as
    it makes sense: bytes that are no UTF-8 are replaced, and a quote that is never closed
    takes in the rest of the file.
    """
    csv.field_size_limit(1 << 62)  # the default refuses long values
    data, fault = content or b"", None
    try:
        text = data.decode("utf-8-sig")
    except UnicodeDecodeError:
        text, fault = data.decode("utf-8-sig", "replace"), "not UTF-8"
    try:
        for _ in csv.reader(io.StringIO(text, newline=""), strict=True):
            pass
    except csv.Error as error:
        fault = fault or str(error)
    lines = [line for line in csv.reader(io.StringIO(text, newline="")) if line]
    at = list(range(len(kind.columns)))
    if kind.headers:
        header = lines.pop(0) if lines else []
        missing = [h for h in kind.headers if h not in header]
        if missing:
            fault = fault or f"no column {', '.join(missing)}"
        at = [header.index(h) if h in header else len(header) for h in kind.headers]
    return [[(line[i] or None) if i < len(line) else None for i in at] for line in lines], fault


def _of_kind(files: DataFrame, kind: ListKind) -> DataFrame:
    return files.where(F.substring_index("path", "/", -1) == kind.file_name)


def list_lines(files: DataFrame, kind: ListKind) -> DataFrame:
    """``line_no`` and text columns of all ``files (export_id, content)``, in the order of their ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_id, content in zip(*(batch.column(i).to_pylist() for i in range(2))):
                lines, _ = parsed_list(content, kind)
                values = zip(*lines) if lines else [()] * len(kind.columns)
                yield pa.record_batch(
                    [pa.array([file_id] * len(lines), pa.int64()), pa.array(range(len(lines)), pa.int64()),
                     *(pa.array(column, pa.string()) for column in values)],
                    ["export_id", "line", *kind.columns])

    schema = ", ".join(["export_id bigint", "line bigint", *(f"{c} string" for c in kind.columns)])
    lines = files.select("export_id", "content").mapInArrow(run, schema)
    # One row a list file, so a short table; ids themselves may be too large to count lines in.
    numbers = files.select("export_id", F.row_number().over(Window.orderBy("export_id")).alias("file"))
    return lines.join(numbers, "export_id").select(
        (F.col("file").cast("bigint") * _LINES_OF_A_FILE + F.col("line")).alias("line_no"), *kind.columns)


def list_faults(files: DataFrame) -> DataFrame:
    """``(export_id, path, reason)`` of received lists that cannot be read as they should be."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = {kind.file_name: kind for kind in (CUSTOMER_NAMES, ADDITIONAL_ITEMS, PRICES)}
        for batch in batches:
            found = []
            for file_id, path, content in zip(*(batch.column(i).to_pylist() for i in range(3))):
                _, fault = parsed_list(content, kinds[path.rsplit("/", 1)[-1]])
                if fault:
                    found.append({"export_id": file_id, "path": path, "reason": fault})
            yield pa.RecordBatch.from_pylist(found, pa.schema([("export_id", pa.int64()), ("path", pa.string()), ("reason", pa.string())]))

    names = [kind.file_name for kind in (CUSTOMER_NAMES, ADDITIONAL_ITEMS, PRICES)]
    lists = files.where(F.substring_index("path", "/", -1).isin(names))
    return lists.select("export_id", "path", "content").mapInArrow(run, "export_id bigint, path string, reason string")


def received_customer_names(files: DataFrame) -> DataFrame:
    """``line_no, client_key, customer`` of all received ``customer_names.csv``."""
    return list_lines(_of_kind(files, CUSTOMER_NAMES), CUSTOMER_NAMES)


def received_additional_items(files: DataFrame) -> DataFrame:
    """``line_no`` and the charges' text columns of all received ``additional_invoice_items.csv``."""
    return list_lines(_of_kind(files, ADDITIONAL_ITEMS), ADDITIONAL_ITEMS)


def read_customer_names_csv(spark: SparkSession, path: str) -> DataFrame:
    """The list at ``path``, a file or a folder of them, as ``line_no, client_key, customer``."""
    return list_lines(files_in_folder(spark, path), CUSTOMER_NAMES)


def read_additional_items_csv(spark: SparkSession, path: str) -> DataFrame:
    """One-off charges: ``line_no, customer_file_name, description, quantity`` as text."""
    return list_lines(files_in_folder(spark, path), ADDITIONAL_ITEMS)


def read_price_matrix_csv(spark: SparkSession, path: str) -> DataFrame:
    """Price lines: ``row_no, lx_type_code, invoice_description, price`` (price as double)."""
    lines = list_lines(files_in_folder(spark, path), PRICES).withColumnRenamed("line_no", "row_no")
    return lines.withColumn("price", F.col("price").try_cast("double"))
