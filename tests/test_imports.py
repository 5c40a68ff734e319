"""Catalog uploads: decoding, header checks, value parsing, rejects and new ids."""

from __future__ import annotations

import io
import re
import zipfile
from decimal import Decimal

import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests.conftest import data_root
from tillwise.operators import imports
from tillwise.plans import reports
from tillwise.sources.uploads import decode_upload, upload_headers, upload_rows

BOM = b"\xef\xbb\xbf"


def _xlsx(first_rows, second_rows) -> bytes:
    """A two-sheet workbook: shared strings, inline strings, numbers and a blank cell."""
    shared = ["name", "cost_price", "Bulb"]

    def cell(ref, value):
        if value is None:
            return ""
        if isinstance(value, str) and value in shared:
            return f'<c r="{ref}" t="s"><v>{shared.index(value)}</v></c>'
        if isinstance(value, str):
            return f'<c r="{ref}" t="inlineStr"><is><t>{value}</t></is></c>'
        return f'<c r="{ref}"><v>{value}</v></c>'

    def sheet(rows):
        body = "".join(
            f'<row r="{i}">' + "".join(cell(f"{chr(65 + j)}{i}", v) for j, v in enumerate(r)) + "</row>"
            for i, r in enumerate(rows, start=1))
        return ('<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
                f"<sheetData>{body}</sheetData></worksheet>")

    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} {rel}><sheets><sheet name="Stock" sheetId="1" r:id="rId1"/>'
                                      '<sheet name="Notes" sheetId="2" r:id="rId2"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/>'
                   '<Relationship Id="rId2" Target="worksheets/sheet2.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f"<sst {ns}>" + "".join(f"<si><t>{s}</t></si>" for s in shared) + "</sst>")
        z.writestr("xl/worksheets/sheet1.xml", sheet(first_rows))
        z.writestr("xl/worksheets/sheet2.xml", sheet(second_rows))
    return buf.getvalue()


# Made-up catalog files for the test.
FILES = {
    "u/headers.csv": b" Name ,COST_PRICE,Selling_Price,current_stock\nSwitch,15.00,25.00,5\n",
    "u/missing.csv": b"name,Cost Price,selling_price\nFan,1.00,2.00\n",
    "u/latin1.CSV": b"name,cost_price,selling_price,current_stock\nCaf\xe9,1.00,2.00,3\n",
    "u/quoted.csv": BOM + b'name,cost_price,selling_price,current_stock\r\n"Pipe 1"" x, 2",4.10,5.00,7\r\n',
    "u/reordered.csv": b"current_stock,selling_price,name,cost_price,category\n9,3.50,Tape,2.25,\n",
    "u/values.csv": (b"name,cost_price,selling_price,current_stock,min_stock_level,brand\n"
                     b"A,1.00,2.00,3,,X\n"),
    "u/bad.csv": (b"name,cost_price,selling_price,current_stock,min_stock_level\n"
                  b"A, 12.5 ,Rs. 120.00,5.0,NA\n"
                  b'B,"1,234.00",2,-3,ten\n'
                  b"C,-4.005,2,-1.9,\n"
                  b",,,,\n"),
    "u/header_only.csv": b"name,cost_price,selling_price,current_stock\n",
    "u/two_sheets.xlsx": _xlsx([[" Name ", "cost_price", "Selling_Price", "current_stock"],
                                ["Bulb", 60, 100.5, 10], ["Lamp", None, "7", 2]],
                               [["note"], ["ignored"]]),
}


@pytest.fixture(scope="module")
def uploads(spark):
    return spark.createDataFrame([(p, None, len(c), c) for p, c in FILES.items()],
                                 "path string, modified_at timestamp, length bigint, content binary")


def test_header_checks(spark, uploads):
    got = {r.path: r for r in imports.file_check(upload_headers(uploads)).collect()}
    assert got["u/headers.csv"].columns == ["name", "cost_price", "selling_price", "current_stock"]
    assert got["u/headers.csv"].accepted
    assert got["u/missing.csv"].missing == ["cost_price", "current_stock"]
    assert got["u/missing.csv"].unknown == ["cost price"]
    assert (got["u/latin1.CSV"].encoding, got["u/latin1.CSV"].format) == ("latin-1", "csv")
    assert got["u/quoted.csv"].encoding == "utf-8" and got["u/quoted.csv"].columns[0] == "name"
    assert got["u/values.csv"].unknown == ["brand"] and not got["u/values.csv"].accepted
    assert got["u/header_only.csv"].data_rows == 0 and got["u/header_only.csv"].accepted
    assert got["u/two_sheets.xlsx"].format == "xlsx" and got["u/two_sheets.xlsx"].encoding is None
    assert got["u/two_sheets.xlsx"].data_rows == 2


def test_rows_and_cells(spark, uploads):
    rows = {(r.path, r.source_row): r.cells for r in upload_rows(uploads).collect()}
    assert rows[("u/latin1.CSV", 1)]["name"] == "Café"
    assert rows[("u/quoted.csv", 1)]["name"] == 'Pipe 1" x, 2'
    assert rows[("u/reordered.csv", 1)] == {"current_stock": "9", "selling_price": "3.50", "name": "Tape",
                                            "cost_price": "2.25", "category": None}
    assert rows[("u/two_sheets.xlsx", 1)] == {"name": "Bulb", "cost_price": "60", "selling_price": "100.5",
                                              "current_stock": "10"}
    assert rows[("u/two_sheets.xlsx", 2)]["cost_price"] is None
    assert not any(p == "u/header_only.csv" for p, _ in rows)


def test_rejects_and_imported_values(spark, uploads):
    rows, checks = upload_rows(uploads), imports.file_check(upload_headers(uploads))
    bad = {(r.path, r.source_row): r.bad_columns for r in imports.rejects(rows, checks).collect()}
    assert bad == {("u/bad.csv", 1): ["selling_price", "min_stock_level"],
                   ("u/bad.csv", 2): ["cost_price", "min_stock_level"]}
    got = {(r.source_path, r.source_row): r for r in imports.import_rows(rows, checks).collect()}
    c = got[("u/bad.csv", 3)]
    assert (c.cost_price, c.selling_price, c.current_stock, c.min_stock_level) == (Decimal("-4.01"), Decimal("2.00"), -1, None)
    empty = got[("u/bad.csv", 4)]
    assert (empty.name, empty.cost_price, empty.current_stock) == (None, None, None)
    assert got[("u/quoted.csv", 1)].current_stock == 7
    assert ("u/values.csv", 1) not in got and ("u/missing.csv", 1) not in got
    lamp = got[("u/two_sheets.xlsx", 2)]
    assert (lamp.name, lamp.cost_price, lamp.selling_price) == ("Lamp", None, Decimal("7.00"))


def test_preview_limits_rows_per_file(spark, uploads):
    assert imports.preview(upload_rows(uploads), 1).count() == len(FILES) - 1


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
def test_csv_rows_match_pandas_reader(spark, folder):
    root = data_root(folder)
    got = {(r.path, r.source_row): r.cells for r in reports.import_csv_rows(spark, root).collect()}
    expected = {}
    for f in pq.read_table(f"{root}/upload_files.parquet").to_pylist():
        if not f["path"].lower().endswith(".csv"):
            continue
        data = f["content"]
        try:
            data.decode("utf-8")
            encoding = "utf-8-sig"
        except UnicodeDecodeError:
            encoding = "latin-1"
        frame = pd.read_csv(io.BytesIO(data), dtype=str, keep_default_na=False, encoding=encoding)
        names = [c.strip().lower() for c in frame.columns]
        for i, values in enumerate(frame.itertuples(index=False), start=1):
            expected[(f["path"], i)] = {n: (v if v != "" else None) for n, v in zip(names, values)}
    assert got == expected


def test_decode_matches_for_every_upload():
    root = data_root("odd")
    for f in pq.read_table(f"{root}/upload_files.parquet").to_pylist():
        fmt, _, header, rows = decode_upload(f["path"], f["content"])
        assert fmt in ("csv", "xlsx") and all(isinstance(h, str) for h in header)


def test_import_stream_from_a_drop_folder(spark, uploads):
    import os
    import tempfile
    from tillwise import streaming
    from tillwise.sources.uploads import upload_folder
    folder = tempfile.mkdtemp(prefix="run-drop-", dir="/tmp")
    for path, content in FILES.items():
        with open(os.path.join(folder, os.path.basename(path)), "wb") as handle:
            handle.write(content)
    root = data_root("sf0.001")
    work = tempfile.mkdtemp(prefix="run-work-", dir="/tmp")
    got = streaming.catalog_import_stream(spark, root, work, uploads=upload_folder(spark, folder, stream=True))
    dropped = upload_folder(spark, folder)
    expected = imports.import_rows(upload_rows(dropped), imports.file_check(upload_headers(dropped)))
    assert sorted(got.collect()) == sorted(expected.collect())
    assert {r.source_path.rsplit("/", 1)[-1] for r in got.collect()} == {
        "headers.csv", "latin1.CSV", "quoted.csv", "reordered.csv", "bad.csv", "two_sheets.xlsx"}


def test_a_lone_carriage_return_stays_in_its_field():
    """Made-up files with old line ends inside fields."""
    content = b'name,cost_price\r\nBulb\rwarm,1.00\r\n"Fan\r\nwhite\r",2.00\r\r\n\r,3\n'
    assert decode_upload("u/a.csv", content)[2:] == (["name", "cost_price"], [
        (1, ["Bulb\rwarm", "1.00"]), (2, ["Fan\r\nwhite\r", "2.00\r"]), (3, ["\r", "3"])])


def test_a_workbook_without_row_and_cell_references():
    content = _xlsx([["name", "cost_price"], ["Bulb", 12], ["Fan", None, 7]], [])
    bare = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(content)) as old, zipfile.ZipFile(bare, "w") as new:
        for entry in old.namelist():
            data = old.read(entry)
            if entry.endswith("sheet1.xml"):
                data = re.sub(rb'<row r="\d+"', b"<row", re.sub(rb'<c r="[AB]\d+"', b"<c", data))
            new.writestr(entry, data)
    assert decode_upload("u/a.xlsx", bare.getvalue()) == ("xlsx", None, ["name", "cost_price"], [
        (1, ["Bulb", "12"]), (2, ["Fan", None, "7"])])
