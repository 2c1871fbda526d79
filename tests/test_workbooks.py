"""Workbook ingest: generated .xlsx files decoded on executors, then staged.

Every workbook here is made up for the test and written with the standard library.
"""

from __future__ import annotations

import os
import zipfile
from datetime import date
from xml.sax.saxutils import escape

from leasetally.operators import exports as export_ops
from leasetally.operators import staging
from leasetally.sources.tables import BillingInputs
from leasetally.sources.workbooks import (
    decode_exports,
    files_in_folder,
    ingest_workbooks,
    manifest_and_rows,
)

_NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RNS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def _col(i: int) -> str:
    name = ""
    i += 1
    while i:
        i, rem = divmod(i - 1, 26)
        name = chr(65 + rem) + name
    return name


def write_xlsx(path: str, rows: list[list], inline: bool = False) -> None:
    """Rows of values (None leaves a cell out); strings shared unless ``inline``."""
    shared: list[str] = []
    body = []
    for r, values in enumerate(rows, start=1):
        cells = []
        for c, v in enumerate(values):
            ref = f"{_col(c)}{r}"
            if v is None:
                continue
            if isinstance(v, (int, float)):
                cells.append(f'<c r="{ref}"><v>{v}</v></c>')
            elif inline:
                cells.append(f'<c r="{ref}" t="inlineStr"><is><t>{escape(v)}</t></is></c>')
            else:
                shared.append(v)
                cells.append(f'<c r="{ref}" t="s"><v>{len(shared) - 1}</v></c>')
        body.append(f'<row r="{r}">{"".join(cells)}</row>')
    sheet = f'<worksheet {_NS}><sheetData>{"".join(body)}</sheetData></worksheet>'
    strings = "".join(f"<si><t>{escape(s)}</t></si>" for s in shared)
    with zipfile.ZipFile(path, "w") as z:
        z.writestr(
            "xl/workbook.xml",
            f'<workbook {_NS} {_RNS}><sheets><sheet name="Report" sheetId="1" r:id="rId1"/>'
            "</sheets></workbook>",
        )
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/>'
            "</Relationships>",
        )
        z.writestr("xl/worksheets/sheet1.xml", sheet)
        if shared:
            z.writestr("xl/sharedStrings.xml", f"<sst {_NS}>{strings}</sst>")


HEADER = ["Contract ID", "Contract Name", "Lease Status", "Region", "Landlord"]


def _make_inbox(folder: str) -> None:
    os.makedirs(folder)
    write_xlsx(
        os.path.join(folder, "a.xlsx"),
        [
            ["Lease Count Report acme.xlsx"],
            HEADER,
            ["00017", "Store 1", "Open", "Europe", "Holder & Co"],
            ["00018", "Store 2", None, None, None],
            ["00019", None, "Closed", "Asia", None],
        ],
    )
    write_xlsx(
        os.path.join(folder, "b.xlsx"),
        [["Equipment Count acme.xlsx"], HEADER, ["E1", "Unit", "Open", None, None]],
        inline=True,
    )
    write_xlsx(
        os.path.join(folder, "c.xlsx"),
        [["Lease Count beta"], ["Contract ID", "Contract Name", "Status"], [5, "S", "Open"]],
    )
    write_xlsx(os.path.join(folder, "d.xlsx"), [["Lease Count gamma.xlsx"], HEADER])
    with open(os.path.join(folder, "~$a.xlsx"), "wb") as f:
        f.write(b"\x00lock")
    with open(os.path.join(folder, "broken.xlsx"), "wb") as f:
        f.write(b"not a zip")
    with open(os.path.join(folder, "notes.csv"), "w") as f:
        f.write("x\n")


def test_decode_and_manifest(spark, tmp_path):
    inbox = str(tmp_path / "inbox")
    _make_inbox(inbox)
    manifest, rows = manifest_and_rows(decode_exports(files_in_folder(spark, inbox)))
    by_name = {os.path.basename(r["path"]): r for r in manifest.collect()}
    assert set(by_name) == {"a.xlsx", "b.xlsx", "c.xlsx", "d.xlsx", "~$a.xlsx", "broken.xlsx", "notes.csv"}
    assert {n: r["status"] for n, r in by_name.items() if r["status"] != "read"} == {
        "~$a.xlsx": "ignored", "notes.csv": "ignored", "broken.xlsx": "unreadable"}
    assert by_name["a.xlsx"]["title"] == "Lease Count Report acme.xlsx"
    assert by_name["a.xlsx"]["header"] == HEADER
    assert by_name["c.xlsx"]["header"] == ["Contract ID", "Contract Name", "Status"]
    for unreadable in ("~$a.xlsx", "broken.xlsx", "notes.csv"):
        assert by_name[unreadable]["title"] is None and by_name[unreadable]["header"] is None
    got = {
        (os.path.basename(p), r["row_no"]): r
        for p, r in ((r["path"], r) for r in rows.join(manifest, "export_id").collect())
    }
    assert got[("a.xlsx", 3)]["contract_id"] == "00017"
    assert got[("a.xlsx", 3)]["landlord"] == "Holder & Co"
    assert got[("a.xlsx", 4)]["lease_status"] is None
    assert got[("a.xlsx", 5)]["contract_name"] is None
    assert got[("b.xlsx", 3)]["contract_name"] == "Unit"
    assert got[("c.xlsx", 3)]["contract_id"] == "5" and got[("c.xlsx", 3)]["lease_status"] is None
    assert not [k for k in got if k[0] == "d.xlsx"]


def test_ingested_tables_stage(spark, tmp_path):
    inbox = str(tmp_path / "inbox")
    _make_inbox(inbox)
    manifest, rows = ingest_workbooks(files_in_folder(spark, inbox), str(tmp_path / "tables"))
    counted = export_ops.count_lease_exports(manifest).first()
    assert (counted["lease_files"], counted["equipment_files"], counted["ignored_files"]) == (3, 1, 3)
    regional = spark.createDataFrame([], "client_key string, domestic_regions array<string>")
    rules = spark.createDataFrame(
        [], "rule_no bigint, feed_key string, target_key string, match_on string, "
        "prefixes array<string>, exclude_name_prefixes array<string>",
    )
    inputs = BillingInputs(
        exports=manifest.select("export_id", "path", "modified", "title", "header"),
        rows=rows,
        names=None, items=None, prices=None, history=None, rules=rules, regional=regional,
    )
    staged = staging.staged_rows(inputs, date(2026, 12, 31)).collect()
    assert sorted((r["kind"], r["client_key"], r["row_no"]) for r in staged) == [
        ("equipment", "acme", 3),
        ("lease", "acme", 3),
        ("lease", "acme", 4),
        ("lease", "acme", 5),
        ("lease", "beta", 3),
    ]
    reasons = {r["client_key"]: r["reason"] for r in export_ops.incomplete_exports(inputs.exports, regional).collect()}
    assert reasons == {"beta": "missing Lease Status"}
