"""Ingest of client export workbooks (``.xlsx``) into the manifest and sheet-row tables.

Files come from a folder (Spark's ``binaryFile`` source) or from a table that holds their
content. ``decode_exports`` reads each workbook on an executor inside ``mapInArrow``: a workbook is a zip of XML parts, read
here with the standard library. Only what the exports need is decoded: the first sheet,
shared and inline strings, numbers, booleans, cached formula values and sparse cells.

A workbook cannot be split, so parallelism is across files; within a file the decoder
streams, emitting Arrow batches of rows as it parses, so a large export is never held as
one record. Every listed file yields a manifest row, even an empty, corrupt or non-workbook
one (its title and header are null), so that the staging report can count it.

An export's A1 holds its title, the header is on row 2, and data follow. The office's own
workbooks (prices, reviewed details) have the header on row 1 and may name their sheet; they are
read with ``sheet_table``.
"""

from __future__ import annotations

import io
import os
import re
import zipfile
import zlib
import xml.etree.ElementTree as ET
from collections.abc import Iterator
from datetime import date, timedelta
from decimal import Decimal
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leasetally.functions.text import na_to_null
from leasetally.sources.sinks import run_scoped_name

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_CELL_REF = re.compile(r"^([A-Z]+)(\d+)$")

TITLE_ROW = 1
HEADER_ROW = 2
BATCH_ROWS = 4096

# Sheet columns by header text: their table column names and types.
SHEET_COLUMNS = {
    "Contract ID": ("contract_id", "string"),
    "Contract Name": ("contract_name", "string"),
    "Lease Status": ("lease_status", "string"),
    "Region": ("region", "string"),
    "Property Address": ("property_address", "string"),
    "Commencement Date": ("commencement_date", "date"),
    "Expiration Date": ("expiration_date", "date"),
    "Rentable SF": ("rentable_sf", "double"),
    "Landlord": ("landlord", "string"),
    "Monthly Rent": ("monthly_rent", "double"),
}
MANIFEST_COLUMNS = ("export_id", "path", "modified", "title", "header", "size_bytes", "status")
DECODED_SCHEMA = (
    "export_id bigint, path string, modified timestamp_ntz, size_bytes bigint, row_no bigint, "
    "status string, title string, header array<string>, "
    + ", ".join(f"{name} {kind}" for name, kind in SHEET_COLUMNS.values())
)
_DAY_ZERO = date(1899, 12, 30)


def _column_index(letters: str) -> int:
    index = 0
    for ch in letters:
        index = index * 26 + (ord(ch) - 64)
    return index - 1


def _text(node) -> str:
    """Plain text or joined runs of different format, without reading aids for its characters."""
    runs = (*node.findall(f"{_MAIN}t"), *node.findall(f"{_MAIN}r/{_MAIN}t"))
    return "".join(t.text or "" for t in runs)


def _shared_strings(book: zipfile.ZipFile) -> list[str]:
    try:
        data = book.read("xl/sharedStrings.xml")
    except KeyError:
        return []
    return [_text(si) for si in ET.fromstring(data).iter(f"{_MAIN}si")]


def _sheet_path(book: zipfile.ZipFile, name: str | None) -> str:
    """The part that holds the sheet called ``name``, or the first one."""
    workbook = ET.fromstring(book.read("xl/workbook.xml"))
    sheet = next(s for s in workbook.iter(f"{_MAIN}sheet") if name in (None, s.attrib.get("name")))
    rel_id = sheet.attrib[f"{_REL}id"]
    rels = ET.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{_PKG_REL}Relationship"):
        if rel.attrib["Id"] == rel_id:
            target = rel.attrib["Target"].lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    raise KeyError(rel_id)


def _cell_value(cell, shared: list[str]) -> str | Decimal | None:
    """Text, or a number; a formula's stored result. Null for an empty cell."""
    kind = cell.attrib.get("t", "n")
    if kind == "inlineStr":
        node = cell.find(f"{_MAIN}is")
        return None if node is None else _text(node) or None
    value = cell.find(f"{_MAIN}v")
    if value is None or value.text is None:
        return None
    if kind == "s":
        return shared[int(value.text)] or None
    if kind == "b":
        return "TRUE" if value.text == "1" else "FALSE"
    return Decimal(value.text) if kind == "n" else value.text


def sheet_rows(content: bytes, sheet_name: str | None = None) -> Iterator[tuple[int, list[str | Decimal | None]]]:
    """``(sheet row number, values by column)`` for every row of the named sheet, or the first one.

    All checksums are verified first, so a damaged workbook raises before it yields rows.
    """
    book = zipfile.ZipFile(io.BytesIO(content))
    if damaged := book.testzip():
        raise zipfile.BadZipFile(damaged)
    shared, number = _shared_strings(book), 0
    with book.open(_sheet_path(book, sheet_name)) as sheet:
        for _, node in ET.iterparse(sheet, events=("end",)):
            if node.tag != f"{_MAIN}row":
                continue
            values: list[str | Decimal | None] = []
            for cell in node.iter(f"{_MAIN}c"):
                match = _CELL_REF.match(cell.attrib.get("r", ""))
                column = _column_index(match.group(1)) if match else len(values)
                values.extend([None] * (column + 1 - len(values)))
                values[column] = _cell_value(cell, shared)
            number = int(node.attrib.get("r", number + 1))
            yield number, values
            node.clear()


# What damaged, cut off and password-protected workbooks raise.
UNREADABLE = (
    zipfile.BadZipFile, zlib.error, ET.ParseError, EOFError, LookupError, RuntimeError,
    StopIteration, ValueError, ArithmeticError,
)


def _as_text(value: str | Decimal | None) -> str | None:
    """A cell as text; whole numbers give their digits."""
    if isinstance(value, Decimal):
        return str(int(value)) if value == value.to_integral_value() else str(float(value))
    return value


def _typed(value: str | Decimal | None, kind: str):
    """A cell as a table value; null where text stands in place of a number or date."""
    if kind == "string":
        return _as_text(value)
    if not isinstance(value, Decimal):
        return None
    if kind == "double":
        return float(value)
    try:
        return _DAY_ZERO + timedelta(days=int(value))
    except OverflowError:
        return None


def _filled(values: list) -> list[str | None]:
    """Header texts up to the last filled cell."""
    last = max((i for i, v in enumerate(values) if v is not None), default=-1)
    return [_as_text(v) for v in values[: last + 1]]


def _decode_file(path: str, content: bytes) -> Iterator[dict]:
    """One record per data row, then the file's manifest record (``row_no`` 0)."""
    name = path.rsplit("/", 1)[-1]
    if not name.endswith(".xlsx") or name.startswith("~$"):
        yield {"row_no": 0, "status": "ignored"}
        return
    title, header, columns = None, [], []
    try:
        for number, values in sheet_rows(content):
            if number == TITLE_ROW:
                title = _as_text(values[0]) if values else None
            elif number == HEADER_ROW:
                header = _filled(values)
                columns = [(header.index(h), *c) for h, c in SHEET_COLUMNS.items() if h in header]
            elif any(v is not None for v in values):
                yield {"row_no": number} | {
                    column: _typed(values[at], kind) for at, column, kind in columns if at < len(values)
                }
    except UNREADABLE:
        yield {"row_no": 0, "status": "unreadable"}
    else:
        yield {"row_no": 0, "status": "read", "title": title, "header": header}


_ARROW_TYPES = {"string": pa.string(), "date": pa.date32(), "double": pa.float64()}
_DECODED_ARROW = pa.schema(
    [
        ("export_id", pa.int64()),
        ("path", pa.string()),
        ("modified", pa.timestamp("us")),
        ("size_bytes", pa.int64()),
        ("row_no", pa.int64()),
        ("status", pa.string()),
        ("title", pa.string()),
        ("header", pa.list_(pa.string())),
        *((name, _ARROW_TYPES[kind]) for name, kind in SHEET_COLUMNS.values()),
    ]
)


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer: list[dict] = []
    for batch in batches:
        for i in range(batch.num_rows):
            file = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
            content = file.pop("content")
            for record in _decode_file(file["path"], content or b""):
                buffer.append(file | record)
                if len(buffer) >= BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist(buffer, schema=_DECODED_ARROW)
                    buffer = []
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema=_DECODED_ARROW)


def files_in_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every file in ``folder`` (recursively): ``export_id, path, modified, size_bytes, content``.

    The id is a hash of the path. Spark's file listing hides names that start with ``_`` or
    ``.``; editor lock files (``~$``) are listed and later ignored.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return files.select(
        F.xxhash64("path").alias("export_id"),
        "path",
        F.col("modificationTime").cast("timestamp_ntz").alias("modified"),
        F.col("length").alias("size_bytes"),
        "content",
    )


def files_in_table(received: DataFrame) -> DataFrame:
    """The same columns from a table of files ``(file_id, path, modified, content)``."""
    return received.select(
        F.col("file_id").alias("export_id"),
        "path",
        F.col("modified").cast("timestamp_ntz").alias("modified"),
        F.octet_length("content").cast("bigint").alias("size_bytes"),
        "content",
    )


def decode_exports(files: DataFrame) -> DataFrame:
    """Decoded records of every file: ``row_no`` 0 is the file's manifest record.

    Files are spread over the tasks by their id, since decoding one multiplies its size.
    """
    return files.repartition("export_id").mapInArrow(_decode_batches, DECODED_SCHEMA)


def manifest_and_rows(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Splits decoded records into the manifest and sheet-row tables.

    The manifest's ``status`` is ``ignored``, ``unreadable`` or ``read``; only files read to
    their end have rows. Missing markers in text cells are null.
    """
    manifest = decoded.where("row_no = 0").select(*MANIFEST_COLUMNS)
    columns = [
        na_to_null(F.col(name)).alias(name) if kind == "string" else F.col(name)
        for name, kind in SHEET_COLUMNS.values()
    ]
    read = manifest.where("status = 'read'").select("export_id")
    rows = decoded.where("row_no > 0").join(read, "export_id", "left_semi")
    return manifest, rows.select("export_id", "row_no", *columns)


def ingest_workbooks(files: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Decodes every export once and writes ``lease_exports`` and ``lease_rows`` tables.

    They go into a new folder of ``out_dir``; returns reads of them. Inputs are only read.
    """
    spark = files.sparkSession
    folder = os.path.join(out_dir, run_scoped_name("received"))

    def written(df: DataFrame, name: str) -> DataFrame:
        path = os.path.join(folder, f"{name}.parquet")
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    manifest, rows = manifest_and_rows(written(decode_exports(files), "decoded_exports"))
    return written(manifest, "lease_exports"), written(rows, "lease_rows")


# Columns of the office's own workbooks by header text, in the order of their tables.
PRICE_SHEET = {
    "Lx_Type_Code": ("lx_type_code", "string"),
    "Invoice_Description": ("invoice_description", "string"),
    "Price": ("price", "double"),
}
REVIEW_SHEET = {
    "Date": ("date", "string"),
    "Customer": ("customer", "string"),
    "Lx_Type": ("lx_type", "string"),
    "Lx_Type_Code": ("lx_type_code", "string"),
    "Invoice_Description": ("invoice_description", "string"),
    "Quantity": ("quantity", "double"),
    "Price": ("price", "double"),
    "Total": ("total", "double"),
    "LM_Quantity": ("lm_quantity", "double"),
    "LM_Price": ("lm_price", "double"),
    "LM_Total": ("lm_total", "double"),
    "Qnty_vs_LM": ("qnty_vs_lm", "double"),
    "Price_vs_LM": ("price_vs_lm", "double"),
    "Total_vs_LM": ("total_vs_lm", "double"),
}


def sheet_table(files: DataFrame, columns: dict[str, tuple[str, str]], sheet: str | None = None) -> DataFrame:
    """``row_no`` and the named columns of a sheet with its header on row 1, from all ``files``.

    Columns are found by header, so their order and further ones don't matter. Empty rows are
    skipped and missing markers are null. ``sheet`` names the tab; the first one is read without
    it. ``row_no`` is unique over all files and grows within each.

    These are inputs that a month cannot be billed without, so a workbook that cannot be read,
    or lacks the sheet or a column, stops the job with its path.
    """
    schema = pa.schema([("export_id", pa.int64()), ("row_no", pa.int64()), *((name, _ARROW_TYPES[kind]) for name, kind in columns.values())])

    def rows_of(file_id: int, path: str, content: bytes) -> Iterator[dict]:
        at: list[tuple[int, str, str]] = []
        try:
            for number, values in sheet_rows(content, sheet):
                if number == 1:
                    header = _filled(values)
                    at = [(header.index(h), *column) for h, column in columns.items()]
                elif any(v is not None for v in values):
                    yield {"export_id": file_id, "row_no": number} | {
                        name: _typed(values[i], kind) for i, name, kind in at if i < len(values)}
        except UNREADABLE as error:
            raise ValueError(f"{path} cannot be read: {error!r}") from error
        if not at:
            raise ValueError(f"{path} has no header on row 1")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                rows = rows_of(file["export_id"], file["path"], file["content"])
                while some := list(islice(rows, BATCH_ROWS)):
                    yield pa.RecordBatch.from_pylist(some, schema=schema)

    types = ", ".join(["export_id bigint", "row_no bigint", *(f"{name} {kind}" for name, kind in columns.values())])
    decoded = files.select("export_id", "path", "content").repartition("export_id").mapInArrow(run, types)
    # One row a workbook, so a short table.
    numbers = files.select("export_id", F.row_number().over(Window.orderBy("export_id")).alias("file"))
    cells = [na_to_null(F.col(name)).alias(name) if kind == "string" else F.col(name) for name, kind in columns.values()]
    return decoded.join(numbers, "export_id").select((F.col("file") * F.lit(1 << 32) + F.col("row_no")).alias("row_no"), *cells)
