"""Uploaded catalog files (CSV or workbook) decoded on the executors.

Each upload is one row holding a whole file (``path``, ``content``), as Spark's
``binaryFile`` source or a table of uploads provides it. Files are independent, so
they are spread over tasks by path and decoded by a small Arrow function per task:
the CSV text with Python's csv module, a workbook's first sheet with zipfile and
ElementTree. Everything after decoding (header checks, value parsing, ids) is Spark.
"""

from __future__ import annotations

import csv
import io
import itertools
import re
import zipfile
import zlib
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BOM = b"\xef\xbb\xbf"
_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "p": "http://schemas.openxmlformats.org/package/2006/relationships"}
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")


def file_format(path: str) -> str | None:
    lower = path.lower()
    if lower.endswith(".csv"):
        return "csv"
    if lower.endswith(".xlsx"):
        return "xlsx"
    return None


def clean_header(name) -> str:
    """Trimmed, lower-cased column name; inner spaces stay."""
    return ("" if name is None else str(name)).strip().lower()


def csv_records(text: str) -> list[list[str]]:
    """Fields of every row of CSV text, without empty lines."""
    csv.field_size_limit(2**31 - 1)
    # A carriage return without a line feed belongs to its field, but the csv module ends a row there.
    alone = re.compile("\r(?!\n)")
    stand_in = next(c for c in map(chr, range(0xE000, 0xF900)) if c not in text) if alone.search(text) else ""
    records = [rec for rec in csv.reader(io.StringIO(alone.sub(stand_in, text), newline="")) if rec]
    if stand_in:
        records = [[field.replace(stand_in, "\r") for field in rec] for rec in records]
    return records


def decode_csv(content: bytes) -> tuple[str, list[list[str]]]:
    """Records of a CSV file: UTF-8 (BOM dropped) or, if not valid UTF-8, Latin-1."""
    try:
        text = content[len(BOM):].decode("utf-8") if content.startswith(BOM) else content.decode("utf-8")
        encoding = "utf-8"
    except UnicodeDecodeError:
        text = content.decode("latin-1")
        encoding = "latin-1"
    return encoding, csv_records(text)


def _column_index(letters: str) -> int:
    index = 0
    for ch in letters:
        index = index * 26 + (ord(ch) - 64)
    return index - 1


def _text_of(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def decode_xlsx(content: bytes) -> list[tuple[int, list[str | None]]]:
    """(sheet row number, cell texts) of the first sheet; missing cells are None."""
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        workbook = ElementTree.fromstring(book.read("xl/workbook.xml"))
        first = workbook.find("m:sheets/m:sheet", _NS)
        rel_id = first.get(f"{{{_NS['r']}}}id")
        rels = ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in rels.findall("p:Relationship", _NS) if r.get("Id") == rel_id)
        target = target.lstrip("/")
        sheet_path = target if target.startswith("xl/") else f"xl/{target}"
        shared: list[str] = []
        if "xl/sharedStrings.xml" in book.namelist():
            sst = ElementTree.fromstring(book.read("xl/sharedStrings.xml"))
            shared = [_text_of(si) for si in sst.findall("m:si", _NS)]
        sheet = ElementTree.fromstring(book.read(sheet_path))
    rows = []
    number = 0
    for row in sheet.iterfind("m:sheetData/m:row", _NS):
        number = int(row.get("r") or number + 1)  # rows and cells without a reference follow the one before
        cells: dict[int, str | None] = {}
        col = -1
        for cell in row.findall("m:c", _NS):
            ref = cell.get("r")
            col = _column_index(_CELL_REF.match(ref).group(1)) if ref else col + 1
            kind = cell.get("t")
            if kind == "inlineStr":
                node = cell.find("m:is", _NS)
                value = _text_of(node) if node is not None else None
            else:
                v = cell.find("m:v", _NS)
                value = v.text if v is not None else None
                if kind == "s" and value is not None:
                    value = shared[int(value)]
            cells[col] = value
        width = max(cells) + 1 if cells else 0
        rows.append((number, [cells.get(i) for i in range(width)]))
    return rows


def decode_upload(path: str, content: bytes):
    """(format, encoding, cleaned header, [(source_row, cell texts)]) of one upload."""
    fmt = file_format(path)
    if fmt == "csv":
        encoding, records = decode_csv(content)
        if not records:
            return fmt, encoding, [], []
        header = [clean_header(h) for h in records[0]]
        return fmt, encoding, header, list(enumerate(records[1:], start=1))
    if fmt == "xlsx":
        try:
            rows = decode_xlsx(content)
        except (zipfile.BadZipFile, zlib.error, ElementTree.ParseError, KeyError, StopIteration, AttributeError,
                IndexError, ValueError, TypeError):  # a damaged workbook has no columns, so the file check rejects it
            rows = []
        if not rows:
            return fmt, None, [], []
        header_row, header_cells = rows[0]
        header = [clean_header(h) for h in header_cells]
        return fmt, None, header, [(r - header_row, cells) for r, cells in rows[1:]]
    return None, None, [], []


def _cells_map(header: list[str], values: list) -> list[tuple[str, str | None]]:
    seen: dict[str, str | None] = {}
    for i, name in enumerate(header):
        if name in seen:
            continue
        value = values[i] if i < len(values) else None
        seen[name] = None if value is None or value == "" else value
    return list(seen.items())


HEADER_COLUMNS = ["path", "format", "encoding", "columns", "data_rows"]
ROW_COLUMNS = ["path", "format", "source_row", "cells"]
DECODED_SCHEMA = pa.schema([
    ("path", pa.string()), ("format", pa.string()), ("encoding", pa.string()), ("columns", pa.list_(pa.string())),
    ("data_rows", pa.int64()), ("source_row", pa.int32()), ("cells", pa.map_(pa.string(), pa.string()))])
BATCH_ROWS = 10_000


def _decode(with_rows: bool):
    def records(batch):
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
            fmt, encoding, header, rows = decode_upload(path, content.as_py())
            yield {"path": path, "format": fmt, "encoding": encoding, "columns": header, "data_rows": len(rows)}
            for source_row, values in rows if with_rows else ():
                yield {"path": path, "format": fmt, "source_row": source_row, "cells": _cells_map(header, values)}

    def run(batches):
        for batch in batches:
            found = records(batch)
            while piece := list(itertools.islice(found, BATCH_ROWS)):
                yield pa.RecordBatch.from_pylist(piece, schema=DECODED_SCHEMA)
    return run


def decoded_uploads(uploads: DataFrame, with_rows: bool = True) -> DataFrame:
    """One record for the header of every upload and, ``with_rows``, one for each data row."""
    n = int(uploads.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return uploads.select("path", "content").repartition(n, "path").mapInArrow(
        _decode(with_rows), "path string, format string, encoding string, columns array<string>, data_rows bigint, "
                            "source_row int, cells map<string,string>")


def decoded_headers(decoded: DataFrame) -> DataFrame:
    """One row per upload: format, CSV encoding, cleaned column names in file order, data rows."""
    return decoded.where("source_row is null").select(*HEADER_COLUMNS)


def decoded_rows(decoded: DataFrame) -> DataFrame:
    """One row per data row of every upload: cells keyed by cleaned column name, empty as null."""
    return decoded.where("source_row is not null").select(*ROW_COLUMNS)


def upload_headers(uploads: DataFrame) -> DataFrame:
    """``decoded_headers`` of uploads, when their rows aren't needed."""
    return decoded_headers(decoded_uploads(uploads, with_rows=False))


def upload_rows(uploads: DataFrame) -> DataFrame:
    """``decoded_rows`` of uploads, when their headers aren't needed."""
    return decoded_rows(decoded_uploads(uploads))


def binary_file_uploads(df: DataFrame) -> DataFrame:
    """Shape a ``binaryFile`` source (batch or stream) like the uploads table."""
    return df.select("path", F.col("modificationTime").alias("modified_at"), "length", "content")


BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def upload_folder(spark, folder: str, stream: bool = False) -> DataFrame:
    """Catalog files dropped in ``folder`` (``*.csv``/``*.xlsx``, any case) as upload rows.

    With ``stream=True`` it is a file stream: files landing later arrive as new
    micro-batches, oldest first.
    """
    reader = spark.readStream.schema(BINARY_FILE_SCHEMA) if stream else spark.read
    files = (reader.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.{csv,CSV,Csv,xlsx,XLSX,Xlsx}"))
    return binary_file_uploads(files.load(folder))
