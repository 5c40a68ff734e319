"""Token counts of documents in flat token files.

Such a file holds nothing but fixed-width token numbers, documents one after the other, each
closed by an end-of-document token; there is no index. Blocks of the files are searched for that
token in parallel. A document that began in an earlier block gets its start from a prefix scan
over one summary row per block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.llm.byte_ranges import file_parts, open_file

BLOCK_BYTES = 4 << 20


def document_tokens(spark: SparkSession, folder: str, end_token: int, width: int = 2,
                    block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``path``, ``document`` (from 0 in its file), ``start``, ``tokens`` and ``closed`` of every document.

    ``start`` is the place of its first token in the file and ``tokens`` their number without the
    end token; two end tokens in a row enclose an empty document. Tokens behind the last end token
    are a document that is not ``closed``. ``width`` is the size of a token in bytes, little-endian;
    an incomplete token at the end of a file is left out.
    """
    def search(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for path, length, begin, end in part[["path", "length", "begin", "end"]].itertuples(index=False):
                with open_file(path) as file:
                    file.seek(begin)
                    data = file.read(end - begin)
                tokens = np.frombuffer(data[:len(data) // width * width], dtype=f"<u{width}")
                ends = np.flatnonzero(tokens == end_token) + begin // width
                # One row for each end token, and one that tells of the block: its last end and its size.
                yield pd.DataFrame({"path": path, "begin": begin, "stop": [*ends, begin // width + len(tokens)],
                                    "last": ends[-1] if len(ends) else -1,
                                    "number": [*range(len(ends)), len(ends)],
                                    "summary": [False] * len(ends) + [True],
                                    "previous": [-1, *ends[:-1]][:len(ends)] + [-1], "final": end >= length})

    found = (file_parts(spark, folder, block_bytes // width * width)
             .mapInPandas(search, "path string, begin long, stop long, last long, number long, summary boolean, "
                                  "previous long, final boolean").checkpoint(eager=True))
    before = Window.partitionBy("path").orderBy("begin").rowsBetween(Window.unboundedPreceding, -1)
    blocks = found.where("summary").select(
        "path", "begin", F.coalesce(F.max("last").over(before), F.lit(-1)).alias("carried"),
        F.coalesce(F.sum("number").over(before), F.lit(0)).alias("earlier"))
    rows = found.join(blocks, ["path", "begin"])
    start = F.greatest("carried", "previous", F.when(F.col("summary"), F.col("last")).otherwise(-1)) + 1
    return (rows.withColumn("start", start).withColumn("tokens", F.col("stop") - F.col("start"))
            .where("not summary or (final and tokens > 0)")
            .select("path", (F.col("earlier") + F.col("number")).alias("document"), "start", "tokens",
                    (~F.col("summary")).alias("closed")))
