"""Large CSV files read by many tasks, with quoted fields that span lines and blocks.

Spark hands out a file in blocks of lines, but whether a line begins inside a quoted field depends
on everything before it. So the first pass follows each block under both assumptions and reports,
for each, how many rows end in it and whether it ends inside quotes. From these few figures per
block a running pass over the blocks tells how each one really begins and the number of its first
row. The second pass then decodes all blocks independently. A row that spans blocks is put
together from its pieces.

The results have the columns of ``decoded_headers`` and ``decoded_rows``, so that all checks and
imports of uploads work on them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.sources.uploads import BOM, HEADER_COLUMNS, ROW_COLUMNS, clean_header, csv_records

#: Lines that are decoded together.
CHUNK_LINES = 5_000
_CLOSING = re.compile(rb'[^"]*+(?:""[^"]*+)*+"')


def ends_inside(line: bytes, inside: bool) -> bool:
    """Whether ``line`` ends inside a quoted field, if it begins ``inside`` one or at a field's start.

    Only a quote at the start of a field opens it; elsewhere in an unquoted field it is text.
    """
    at = 0
    if not inside:
        if line.startswith(b'"'):
            at = 1
        elif (at := line.find(b',"') + 2) == 1:
            return False
    while closing := _CLOSING.match(line, at):
        at = line.find(b',"', closing.end()) + 2
        if at == 1:
            return False
    return True


def _is_row(line: bytes) -> bool:
    return line not in (b"", b"\r")


class _Course:
    """What a block holds if it begins inside quotes or not: rows that end, and how it ends."""

    def __init__(self, inside: bool) -> None:
        self.inside, self.rows = inside, 0

    def add(self, line: bytes) -> None:
        before, self.inside = self.inside, ends_inside(line, self.inside)
        self.rows += not self.inside and (before or _is_row(line))


_BLOCK_SCHEMA = pa.schema([("path", pa.string()), ("block", pa.int64()), ("valid", pa.bool_()), ("header", pa.list_(pa.binary())),
                           ("rows_outside", pa.int64()), ("inside_outside", pa.bool_()),
                           ("rows_inside", pa.int64()), ("inside_inside", pa.bool_())])


def _survey(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One record per block; the first block of a file also has the lines of the file's first row."""
    now = None

    def report() -> pa.RecordBatch:
        if now[1] == 0 and outside.rows == 0 and outside.inside:
            raise ValueError(f"the header of {now[0]} doesn't end within the first block of the file")
        return pa.RecordBatch.from_pylist([dict(zip(_BLOCK_SCHEMA.names, (
            *now, valid, header, outside.rows, outside.inside, inside.rows, inside.inside)))], schema=_BLOCK_SCHEMA)

    for batch in batches:
        for path, block, line, good in zip(*(column.to_pylist() for column in batch.columns)):
            if (path, block) != now:
                if now:
                    yield report()
                now, valid, header, outside, inside = (path, block), True, [], _Course(False), _Course(True)
            if block == 0 and outside.rows == 0 and (outside.inside or _is_row(line)):
                header.append(line)
            valid &= good
            outside.add(line)
            inside.add(line)
    if now:
        yield report()


def _decoder(pieces: bool):
    """Decode whole rows of blocks or, for ``pieces``, return the parts of rows that span blocks."""
    schema = pa.schema([("path", pa.string()), ("number", pa.int64()), ("block", pa.int64()),
                        ("fields", pa.list_(pa.string()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, held, whole = None, [], 0

        def rows(lines: list[bytes]) -> pa.RecordBatch:
            nonlocal number
            found = csv_records(b"\n".join([*lines, b""]).decode(encoding))
            first, number = number, number + len(found)
            kept = [] if pieces else found
            return pa.RecordBatch.from_pylist([{"path": now[0], "number": first + i, "block": now[1], "fields": fields}
                                               for i, fields in enumerate(kept)], schema=schema)

        def piece(lines: list[bytes], at: int) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{"path": now[0], "number": at, "block": now[1], "fields": [
                b"\n".join(lines).decode(encoding)]}] if pieces and lines else [], schema=schema)

        for batch in batches:
            for path, block, line, encoding_, inside_, before in zip(*(column.to_pylist() for column in batch.columns)):
                if (path, block) != now:
                    if now:
                        yield rows(held[:whole])
                        yield piece(held[whole:], number)
                    now, held, whole = (path, block), [], 0
                    encoding, inside, number, head = encoding_, inside_, before, inside_
                held.append(line)
                inside = ends_inside(line, inside)
                if inside:
                    continue
                if head:  # the row that began in an earlier block ends here
                    yield piece(held, number)
                    number, held, head = number + 1, [], False
                whole = len(held)
                if whole >= CHUNK_LINES:
                    yield rows(held)
                    held, whole = [], 0
        if now:
            yield rows(held[:whole])
            yield piece(held[whole:], number)
    return run


def _blocks(lines: DataFrame) -> DataFrame:
    """How each block begins (``inside`` quotes or not), rows ``before`` it, and its file's encoding and size."""
    surveyed = lines.select("path", "block", "line", "valid").mapInArrow(
        _survey, "path string, block long, valid boolean, header array<binary>, rows_outside long, inside_outside boolean, "
                 "rows_inside long, inside_inside boolean").checkpoint(eager=True)
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    file = Window.partitionBy("path")
    # A block that ends alike under both assumptions settles the state; between such blocks, each either keeps or flips it.
    settled = F.when(F.col("inside_outside") == F.col("inside_inside"), F.struct("block", F.col("inside_outside").alias("state")))
    flips = F.when((F.col("inside_outside") != F.col("inside_inside")) & F.col("inside_outside"), 1).otherwise(0)
    known = (surveyed.withColumn("_flips", F.sum(flips).over(before.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
             .withColumn("_last", F.last(F.when(settled.isNotNull(), F.struct(settled.alias("s"), "_flips")), ignorenulls=True).over(before))
             .withColumn("_since", F.coalesce(F.lag("_flips").over(Window.partitionBy("path").orderBy("block")), F.lit(0))
                         - F.coalesce("_last._flips", F.lit(0)))
             .withColumn("inside", F.coalesce("_last.s.state", F.lit(False)) != (F.col("_since") % 2 == 1)))
    rows = F.when(F.col("inside"), F.col("rows_inside")).otherwise(F.col("rows_outside"))
    ends = F.when(F.col("inside"), F.col("inside_inside")).otherwise(F.col("inside_outside"))
    return (known.withColumn("_rows", rows).withColumn("open", ends)
            .select("path", "block", "inside", "open", "header",
                    F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("before"),
                    # Quotes that are never closed end with the file, and so does their row.
                    (F.sum("_rows").over(file) + F.max(F.struct("block", F.col("open").cast("long"))).over(file)["col2"]).alias("rows"),
                    F.when(F.min("valid").over(file), "utf-8").otherwise("latin-1").alias("encoding"))
            .checkpoint(eager=True))


def _cells(header: Column, fields: Column) -> Column:
    """Fields by column name; of equal names the first counts, and empty or missing fields are null."""
    entries = F.transform(header, lambda name, i: F.struct(
        name.alias("key"), F.nullif(F.get(fields, i), F.lit("")).alias("value"), i.alias("i")))
    first = F.filter(entries, lambda e: F.array_position(header, e["key"]) == e["i"] + 1)
    return F.map_from_entries(F.transform(first, lambda e: F.struct(e["key"], e["value"])))


def large_csv(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Headers and data rows of the CSV file at ``path``, or of all files in that folder.

    They equal those of the same files as uploads, whatever the size of the blocks. A file is UTF-8
    or, if any part of it isn't valid, Latin-1. Empty lines don't count; a file without rows has no
    header record. A carriage return at the very end of a file ends its last row. The block size
    (``spark.sql.files.maxPartitionBytes``) must stay the same until the rows have been read.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"),
        F.col("value").cast("binary").alias("line"), F.is_valid_utf8("value").alias("valid"))
    blocks = _blocks(lines)

    @F.udf("array<string>")
    def names(header, encoding):
        text = b"\n".join([*map(bytes, header), b""]).removeprefix(BOM).decode(encoding)
        return [clean_header(name) for record in csv_records(text) for name in record]

    headers = (blocks.where("block = 0 and size(header) > 0")
               .select("path", F.lit("csv").alias("format"), "encoding", names("header", "encoding").alias("columns"),
                       (F.col("rows") - 1).alias("data_rows")).select(*HEADER_COLUMNS).checkpoint(eager=True))

    def decoded(some: DataFrame, pieces: bool) -> DataFrame:
        # One small row per block is broadcast, which also keeps the lines of a block in order.
        starts = some.select("path", "block", "encoding", "inside", "before")
        return (lines.join(F.broadcast(starts), ["path", "block"])
                .select("path", "block", "line", "encoding", "inside", "before")
                .mapInArrow(_decoder(pieces), "path string, number long, block long, fields array<string>"))

    rows = decoded(blocks, False).select("path", "number", "fields")
    cut = blocks.where("inside or open")
    if not cut.isEmpty():
        record = F.udf(lambda parts: csv_records("\n".join(parts) + "\n")[0], "array<string>")
        joined = (decoded(cut, True).groupBy("path", "number")
                  .agg(F.sort_array(F.collect_list(F.struct("block", F.col("fields")[0].alias("text")))).alias("parts")))
        rows = rows.union(joined.select("path", "number", record("parts.text")))
    rows = (rows.where("number > 0").join(F.broadcast(headers.select("path", "format", "columns")), "path")
            .select("path", "format", F.col("number").cast("int").alias("source_row"), _cells(F.col("columns"), F.col("fields")).alias("cells")))
    return headers, rows.select(*ROW_COLUMNS)
