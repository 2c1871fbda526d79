"""CSV readers of the hand-kept lists. The list contents are made up for the test."""

from __future__ import annotations

from leasetally.operators.customers import name_lookup
from leasetally.operators.items import item_rejects
from leasetally.sources.csv_inputs import (
    list_faults,
    read_additional_items_csv,
    read_customer_names_csv,
    read_price_matrix_csv,
    received_customer_names,
)
from leasetally.sources.workbooks import files_in_folder


def test_names_last_line_wins(spark, tmp_path):
    path = tmp_path / "names.csv"
    path.write_text('acme,Acme Inc\nbeta,"Beta, LLC"\nacme,Acme Holdings\nnone,N/A\n')
    names = read_customer_names_csv(spark, str(path))
    got = {r["client_key"]: r["customer"] for r in name_lookup(names).collect()}
    assert got == {"acme": "Acme Holdings", "beta": "Beta, LLC"}


def test_items_bind_by_header_and_keep_text(spark, tmp_path):
    path = tmp_path / "items.csv"
    path.write_text(
        "Description,Customer_File_Name,Quantity,Notes\n"
        "Abstract,acme,2.9,x\n"
        "Fee,acme,TBD,\n"
        ",,,\n"
    )
    items = read_additional_items_csv(spark, str(path))
    assert items.columns == ["line_no", "customer_file_name", "description", "quantity"]
    rows = items.orderBy("line_no").collect()
    assert [(r["customer_file_name"], r["quantity"]) for r in rows] == [
        ("acme", "2.9"), ("acme", "TBD"), (None, None)
    ]
    assert sorted(r["reason"] for r in item_rejects(items).collect()) == ["bad quantity", "blank"]


def test_price_matrix(spark, tmp_path):
    path = tmp_path / "prices.csv"
    path.write_text("Lx_Type_Code,Invoice_Description,Price\nAcme_Open,Leases,10.125\nAcme_Closed,,n/a\n")
    prices = read_price_matrix_csv(spark, str(path)).orderBy("row_no").collect()
    assert [(r["lx_type_code"], r["price"]) for r in prices] == [("Acme_Open", 10.125), ("Acme_Closed", None)]


def test_quoted_values_are_read_as_written(spark, tmp_path):
    path = tmp_path / "items.csv"
    path.write_text(
        'Customer_File_Name,Description,Quantity\r\n"acme","Fee, ""rush"", two\nlines",3\r\n\r\nacme,  spaced ,1\r\n', newline="")
    rows = read_additional_items_csv(spark, str(path)).orderBy("line_no").drop("line_no").collect()
    assert [tuple(r) for r in rows] == [("acme", 'Fee, "rush", two\nlines', "3"), ("acme", "  spaced ", "1")]


def test_a_folder_of_lists_is_one_list(spark, tmp_path):
    for month in ("a", "b"):
        (tmp_path / month).mkdir()
        (tmp_path / month / "customer_names.csv").write_text(f'{month}1,"{month.upper()}, ""One"" Ltd"\n{month}2,Two\n')
    names = received_customer_names(files_in_folder(spark, str(tmp_path)))
    rows = names.orderBy("line_no").collect()
    assert len({r["line_no"] for r in rows}) == 4
    assert {(r["client_key"], r["customer"]) for r in rows} == {
        ("a1", 'A, "One" Ltd'), ("a2", "Two"), ("b1", 'B, "One" Ltd'), ("b2", "Two")}
    # The lines of a file stay together, in their order.
    assert [r["client_key"] for r in rows] in (["a1", "a2", "b1", "b2"], ["b1", "b2", "a1", "a2"])


def test_faulty_lists_are_reported_and_stop_nothing(spark):
    long = b"x" * 200_000
    # Made up: a value beyond the usual limit, a quote left open, other encodings, a missing column.
    contents = [b'a,"' + long + b'"\n', b'a,"open\nb,B\n', "a,Été\n".encode("latin-1"), b"a,fine\n"]
    rows = [(i, f"in/{i}/customer_names.csv", c) for i, c in enumerate(contents)]
    rows.append((9, "in/additional_invoice_items.csv", b"Description,Quantity\nFee,1\n"))
    files = spark.createDataFrame(rows, "export_id bigint, path string, content binary")
    names = received_customer_names(files).orderBy("line_no").collect()
    assert names[0]["customer"] == long.decode() and names[-1]["customer"] == "fine"
    faults = {r["export_id"]: r["reason"] for r in list_faults(files).collect()}
    assert set(faults) == {1, 2, 9} and faults[9] == "no column Customer_File_Name"
