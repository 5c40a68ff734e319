"""Large CSV files in blocks against the same files decoded whole."""

from __future__ import annotations

import random

import pytest

from tillwise.operators import imports
from tillwise.sources.large_csv import ends_inside, large_csv
from tillwise.sources.uploads import decoded_headers, decoded_rows, decoded_uploads

HEAD = b" Name ,cost_price,selling_price,current_stock,name\r\n"


def _made_up_file(seed: int, rows: int) -> bytes:
    """A made-up catalog with quotes, line breaks and commas where they are hardest to tell apart."""
    pick = random.Random(seed)
    cells = ["", "5", "12.50", 'Pipe 1" x', '"a, b"', '"say ""hi"""', '"two\nlines"', '"\r\n,""\n\n"', '""', "a\rb", '"x"y"z', "café",
             '"' + "long text, \n" * 12 + '"']
    lines = [",".join(pick.choices(cells, k=pick.randint(1, 5))) + pick.choice(["\n", "\r\n", "\n\n"]) for _ in range(rows)]
    return "".join(lines).encode("latin-1" if seed % 3 == 0 else "utf-8")


@pytest.mark.parametrize("block_bytes", [64, 300, 1 << 20])
def test_blocks_equal_whole_files(spark, scratch, block_bytes):
    files = {f"{seed}.csv": HEAD + _made_up_file(seed, 60) for seed in range(6)}
    files["bom.csv"] = b"\xef\xbb\xbf" + HEAD + b"a,1,2,3\n"
    files["open.csv"] = HEAD + b'a,1,2,3\n"never closed,1\n2\n'
    files["blank.csv"] = b"\n\r\n" + HEAD + b"\n\na,1,2,3"
    for name, content in files.items():
        with open(f"{scratch}/{name}", "wb") as out:
            out.write(content)
    old = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", str(block_bytes))
        spark.conf.set("spark.sql.files.openCostInBytes", "0")
        headers, rows = large_csv(spark, scratch)
        found_headers, found_rows = headers.collect(), rows.collect()
    finally:
        for key, value in old.items():
            spark.conf.set(key, value)
    whole = decoded_uploads(spark.createDataFrame([(k, bytearray(v)) for k, v in files.items()], "path string, content binary"))
    name = lambda path: path.rsplit("/", 1)[-1]
    assert {name(r.path): tuple(r)[1:] for r in found_headers} == {r.path: tuple(r)[1:] for r in decoded_headers(whole).collect()}
    expected = sorted((r.path, r.source_row, r.cells) for r in decoded_rows(whole).collect())
    assert sorted(((name(r.path), r.source_row, r.cells) for r in found_rows), key=lambda r: r[:2]) == expected


def test_large_file_is_imported_like_an_upload(spark, scratch):
    with open(f"{scratch}/catalog.csv", "wb") as out:
        out.write(b"name,cost_price,selling_price,current_stock\n" + b"".join(b'"Lamp\n%d",1.50,2,3\n' % i for i in range(500)))
    headers, rows = large_csv(spark, f"{scratch}/catalog.csv")
    products = imports.import_rows(rows, imports.file_check(headers))
    assert products.count() == 500 and products.where("name = 'Lamp\n499' and source_row = 500").count() == 1


def test_quotes_open_only_at_the_start_of_a_field():
    assert not ends_inside(b'5" pipe,a"b', False) and ends_inside(b'a,"b', False) and ends_inside(b'"a""', False)
    assert not ends_inside(b'a",b"', True) and ends_inside(b'a","b', True) and ends_inside(b"", True)
