"""WARC archives: writing pages as compressed records, and a reader that survives damage.

Every record is a gzip member of its own. The reader checks each member and record; after a
failed check it searches for the next valid member or version line, goes on from there, and tells
which bytes it had to leave out. The same search lets a file be read in parts by many tasks: each
starts at the first valid member in its part.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.byte_ranges import file_parts, open_file
from tillwise.session import scratch_dir

#: Payloads below this size are always stored themselves.
REVISIT_BYTES = 100
PART_BYTES = 8 << 20
_START = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
_LENGTH = re.compile(rb"\r\ncontent-length: *(\d+) *\r\n", re.I)


def encode_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One compressed record; a revisit has the HTTP head but no payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + payload if refers_to is None else http
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
            f"WARC-Target-URI: {quote(url or '', safe=':/?#[]@!$&()*+,;=%~')}",
            f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http; msgtype=response"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += [f"Content-Length: {len(block)}", "", ""]
    member = gzip.compress("\r\n".join(head).encode() + block + b"\r\n\r\n", 6, mtime=0)
    # The last byte is 0 unless the record has 16 MB or more; an empty member then ends the file part with 0.
    return member if member[-1] == 0 else member + gzip.compress(b"", mtime=0)


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as WARC files into the new folder ``folder``.

    Of pages with equal payloads of at least 100 bytes, the one with the smallest id holds the
    payload and the others refer to it. A null html is an empty payload. Spark's text writer puts
    the files in place, so a lost task leaves no partial archive: the separator it writes after
    each row is the 0 byte with which every record ends.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 100):
                rows = batch.slice(start, 100).to_pylist()
                yield pa.RecordBatch.from_arrays([pa.array([encode_record(
                    r["page_id"], r["url"], r["payload"], r["digest"], r["refers_to"])[:-1] for r in rows],
                    pa.binary())], ["record"])

    payload = F.coalesce("html", F.lit("")).cast("binary")
    stored = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload"),
                          F.sha2(payload, 256).alias("digest"))
    firsts = (stored.where(F.octet_length("payload") >= REVISIT_BYTES).groupBy("digest")
              .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    (stored.join(firsts, "digest", "left")
     .select("page_id", "url", "payload", "digest", F.when(F.col("page_id") != F.col("first"), F.col("first")).alias("refers_to"))
     .mapInArrow(encode, "record binary").select(F.col("record").cast("string").alias("record"))
     .write.option("lineSep", "\0").text(folder))


class _Part:
    """Bytes of a file from ``begin`` on, read further as needed."""

    def __init__(self, file, begin: int, end: int) -> None:
        self.file, self.begin = file, begin
        file.seek(begin)
        self.data = bytearray(file.read(end - begin))

    def more(self) -> bool:
        piece = self.file.read(1 << 20)
        self.data += piece
        return bool(piece)

    def find(self, at: int) -> int:
        """The next place from ``at`` on that may start a record, or the end of the file."""
        while True:
            found = _START.search(self.data, at)
            if found:
                return found.start()
            at = max(at, len(self.data) - 10)
            if not self.more():
                return len(self.data)

    def record(self, at: int) -> tuple[bytes, int]:
        """The raw record at ``at`` and where it ends. Raises ValueError if a check fails."""
        while len(self.data) < at + 10 and self.more():
            pass
        if self.data.startswith(b"\x1f\x8b\x08", at):
            unpack, out = zlib.decompressobj(31), []
            while not unpack.eof:
                if at >= len(self.data) and not self.more():
                    raise ValueError("member is cut short")
                piece = bytes(self.data[at:at + 8192])
                try:
                    out.append(unpack.decompress(piece))
                except zlib.error as error:
                    raise ValueError("member is damaged") from error
                at += len(piece) - len(unpack.unused_data)
            return b"".join(out), at
        if not self.data.startswith(b"WARC/1.", at):
            raise ValueError("no record starts here")
        while (head := self.data.find(b"\r\n\r\n", at)) < 0:
            if len(self.data) - at > 1 << 20 or not self.more():
                raise ValueError("head is cut short")
        length = _LENGTH.search(self.data, at, head + 2)
        if not length:
            raise ValueError("no length")
        end = head + 8 + int(length[1])
        while len(self.data) < end:
            if not self.more():
                raise ValueError("record is cut short")
        return bytes(self.data[at:end]), end


def decode_record(raw: bytes) -> dict:
    """Fields of a record with size and digest of its payload. Raises ValueError if a check fails."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    lines = head.decode("utf-8", "replace").split("\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}
    if not lines[0].startswith("WARC/1.") or not fields.get("content-length", "").isdigit():
        raise ValueError("no WARC head")
    size = int(fields["content-length"])
    if rest[size:] != b"\r\n\r\n":
        raise ValueError("length is wrong")
    http, _, payload = rest[:size].partition(b"\r\n\r\n")
    digest = fields.get("warc-payload-digest", "").removeprefix("sha256:")
    told = re.search(rb"\r\nContent-Length: (\d+)", http)
    length = int(told[1]) if told else len(payload)
    if fields.get("warc-type") == "response":
        length, own = len(payload), hashlib.sha256(payload).hexdigest()
        if digest and digest != own:
            raise ValueError("payload does not match its digest")
        digest = own
    return {"record_type": fields.get("warc-type"), "record_id": fields.get("warc-record-id"),
            "target_uri": fields.get("warc-target-uri"), "refers_to": fields.get("warc-refers-to"),
            "payload_bytes": length, "payload_digest": digest, "payload": payload}


_FIELDS = pa.schema([("path", pa.string()), ("begin", pa.int64()), ("end", pa.int64()), ("problem", pa.string()),
                     ("record_type", pa.string()), ("record_id", pa.string()), ("target_uri", pa.string()),
                     ("refers_to", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                     ("payload", pa.binary())])


def _records(path: str, begin: int, end: int, payloads: bool) -> Iterator[dict]:
    with open_file(path) as file:
        packed = file.read(2) == b"\x1f\x8b"
        if not packed and begin:
            return  # a version line may also stand inside a payload, so plain files are read from their start
        part = _Part(file, begin, end)
        limit = end - begin if packed else float("inf")
        at, gap, problem = 0, None if begin else 0, "no record starts here"
        # Bytes before the first valid member belong to the part before, but for the start of the file.
        while (at < limit or gap is not None) and (at < len(part.data) or part.more()):
            try:
                raw, after = part.record(at)
                if raw or after - at > 64:
                    found = decode_record(raw)
                    if gap is not None and gap < at:
                        yield {"path": path, "begin": begin + gap, "end": begin + at, "problem": problem}
                    if at >= limit:
                        return
                    yield {"path": path, "begin": begin + at, "end": begin + after, **found,
                           "payload": found["payload"] if payloads else None}
                at = gap = after
            except ValueError as error:
                if gap == at:
                    problem = str(error)
                at = part.find(at + 1)
                if gap is None and at >= limit:
                    return
        if gap is not None and gap < len(part.data) and at >= len(part.data):
            yield {"path": path, "begin": begin + gap, "end": begin + len(part.data), "problem": problem}


def read_archives(spark: SparkSession, folder: str, payloads: bool = True, part_bytes: int = PART_BYTES) -> DataFrame:
    """All records in the WARC files of ``folder``, and the gaps between them.

    A gap has a ``problem`` and only ``path``, ``begin`` and ``end`` besides: bytes that belong to no
    valid record. Records behind a gap are read as usual. With ``payloads`` false the contents stay out.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                rows, size = [], 0
                for record in _records(row["path"], row["begin"], row["end"], payloads):
                    rows.append(record)
                    size += len(record.get("payload") or b"")
                    if len(rows) >= 5000 or size > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, _FIELDS)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, _FIELDS)

    return file_parts(spark, folder, part_bytes).mapInArrow(
        read, "path string, begin long, end long, problem string, record_type string, record_id string, "
              "target_uri string, refers_to string, payload_bytes long, payload_digest string, payload binary")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages into WARC archives in a new folder, and read their records back."""
    folder = scratch_dir(spark, "warc")
    write_archives(spark.read.parquet(f"{root}/pages.parquet"), folder)
    number = lambda column: F.regexp_extract(column, r"page:(-?\d+)>", 1).try_cast("long")
    return (read_archives(spark, folder, payloads=False).where("problem is null")
            .select(number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                    number("refers_to").alias("refers_to")))
