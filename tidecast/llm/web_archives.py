"""Write web pages into WARC archives and read archives back as tables.

On both ways a payload travels as rows of a record identifier and a chunk number, never as
one value: a page of any size passes through a task in pieces of at most ``CHUNK`` bytes.
The reader carries each payload's digest from chunk to chunk.

Archives are gzipped record by record, as crawlers write them, in files of bounded size.
Equal payloads are stored once: later pages revisit the first.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.llm.tables import read_corpus, stored
from tidecast.session import ship_code, work_folder

CHUNK = 1 << 18
# A new archive starts once this many compressed bytes are written.
ARCHIVE_BYTES = 1 << 30
# Payload bytes that the reader hands over at once.
BATCH_BYTES = 1 << 22
# When the page was fetched is not known; archives must name a date.
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
_ID = "urn:page:"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_FIELDS = ["record_id", "record_type", "refers_to", "payload_digest"]


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _table(rows: list[tuple], types: list[pa.DataType], names: list[str]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def page_chunks(pages: DataFrame, smallest_revisit: int = 0, chunk_bytes: int = CHUNK) -> DataFrame:
    """Pages as chunk rows ``(page_id, url, size, sha1, first_id, chunk_no, chunk)``, those of a
    page together and in order. ``first_id`` names the page to revisit, if there is one: the
    smallest ``page_id`` among equal payloads of at least ``smallest_revisit`` bytes.

    A NULL html is an empty payload. Rows without a ``page_id`` never serve as the first of
    their payload; rows that repeat the first page are responses too.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"))
    rows = rows.select("*", F.length("payload").cast("long").alias("size"), F.sha1("payload").alias("sha1"))
    large = rows.filter(F.col("size") >= smallest_revisit)
    # Only payloads that occur twice: a small table with a size known to Spark, which sends it to
    # every task or, beyond its limit, sorts both sides and splits the hot digests.
    groups = large.groupBy("sha1", "size").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
    repeated = stored(groups.filter("n > 1").drop("n"), "repeated-payloads")
    rows = rows.join(repeated, ["sha1", "size"], "left")
    first = F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id"))
    # The payload of a revisit is not stored again.
    last = F.when(first.isNotNull(), 0).otherwise(F.floor((F.greatest("size", F.lit(1)) - 1) / chunk_bytes)).cast("int")
    numbers = F.explode(F.sequence(F.lit(0), last)).alias("chunk_no")
    rows = rows.select("page_id", "url", "size", "sha1", first.alias("first_id"), "payload", numbers)
    piece = F.substring("payload", F.col("chunk_no") * chunk_bytes + 1, F.lit(chunk_bytes))
    piece = F.when(F.col("first_id").isNull(), piece)
    return rows.select("page_id", "url", "size", "sha1", "first_id", "chunk_no", piece.alias("chunk"))


def _head(page_id, url, size, sha1, first_id) -> bytes:
    """All of a record but its payload. A revisit keeps the HTTP head, and so the length."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    target = "".join((url or "").split())
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if first_id is None else 'revisit'}",
        f"WARC-Record-ID: <{_ID}{'' if page_id is None else page_id}>",
        f"WARC-Date: {UNKNOWN_DATE}",
        f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: sha1:{_base32(bytes.fromhex(sha1))}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(http) + (size if first_id is None else 0)}",
    ]
    if first_id is not None:
        lines += [f"WARC-Refers-To: <{_ID}{first_id}>", f"WARC-Profile: {_SAME_PAYLOAD}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + http


class _Archive:
    """One archive file that a task writes, one gzip member for each record."""

    def __init__(self, folder: str):
        # Its own name for each attempt of a task: a repeated task never writes into a file
        # that another one reads.
        self.path = f"{folder}/{uuid.uuid4().hex}.warc.gz"
        system, place = fs.FileSystem.from_uri(self.path)
        system.create_dir(place.rsplit("/", 1)[0], recursive=True)
        self.file, self.size, self.records, self.member = system.open_output_stream(place, compression=None), 0, 0, None

    def _put(self, data: bytes) -> None:
        self.file.write(data)
        self.size += len(data)

    def start(self, head: bytes) -> None:
        self.records += 1
        self.member = zlib.compressobj(6, zlib.DEFLATED, 31)
        self.add(head)

    def add(self, data: bytes) -> None:
        self._put(self.member.compress(data))

    def end(self) -> None:
        if self.member is not None:
            self._put(self.member.compress(b"\r\n\r\n") + self.member.flush())
            self.member = None


def write_archives(chunks: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write ``page_chunks`` as WARC files into ``folder`` and list them: ``(path, records)``.

    ``folder`` is a path or URI that all executors reach. Read only listed files: tasks that
    failed halfway may leave others."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive, done = None, []
        for batch in batches:
            for *head, number, chunk in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if number == 0:
                    if archive is not None:
                        archive.end()
                        if archive.size >= archive_bytes:
                            archive.file.close()
                            done, archive = [*done, archive], None
                    archive = archive or _Archive(folder)
                    archive.start(_head(*head))
                archive.add(chunk or b"")
        if archive is not None:
            archive.end()
            archive.file.close()
            done.append(archive)
        yield _table([(a.path, a.records) for a in done], [pa.string(), pa.int64()], ["path", "records"])

    ship_code(chunks.sparkSession)
    return stored(chunks.mapInArrow(run, "path string, records bigint"), "archive-list")


def _fields(stream: io.BufferedReader) -> tuple[dict[str, str], int]:
    """The header lines up to an empty one, by lower-case name, and how many bytes they take."""
    found, size = {}, 0
    while line := stream.readline():
        size += len(line)
        if not line.strip():
            break
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.lower()] = value.strip()
    return found, size


def _without_id(value: str | None) -> str | None:
    return None if value is None else value.strip("<>").removeprefix(_ID)


def archive_records(stream: io.BufferedReader, chunk_bytes: int = CHUNK) -> Iterator[tuple]:
    """The rows of ``read_archives`` for one open archive."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue  # the empty lines between records
        warc, _ = _fields(stream)
        left = int(warc["content-length"])
        size = None
        if warc.get("content-type", "").startswith("application/http"):
            left -= len(stream.readline())
            http, length = _fields(stream)
            size, left = http.get("content-length"), left - length
        stated = warc.get("warc-payload-digest", "").removeprefix("sha1:") or None
        head = _without_id(warc.get("warc-record-id")), warc.get("warc-type"), _without_id(warc.get("warc-refers-to")), stated
        if head[1] == "revisit":
            yield *head, 0, b"", int(size) if size else None, stated, True
            stream.read(left)
            continue
        digest, number, read = hashlib.sha1(), 0, 0
        while True:
            data = stream.read(min(chunk_bytes, left))
            if len(data) < min(chunk_bytes, left):
                raise ValueError(f"record {head[0]} ends early")
            digest.update(data)
            left, read = left - len(data), read + len(data)
            yield *head, number, data, read, _base32(digest.digest()), left == 0
            number += 1
            if left == 0:
                break


def read_archives(archives: DataFrame, with_payload: bool = True, chunk_bytes: int = CHUNK) -> DataFrame:
    """The records of the WARC files in ``archives(path)``, as chunk rows: ``(record_id,
    record_type, refers_to, payload_digest, chunk_no, chunk, bytes_so_far, digest_so_far, last)``.

    ``payload_digest`` is the one that the archive states, ``digest_so_far`` that of the bytes
    read up to this chunk; both are bare base32 SHA-1. The row with ``last`` describes the whole
    payload. A revisit has one row, with the size and digest of the payload it refers to.
    ``with_payload=False`` reads and digests all bytes but leaves ``chunk`` empty.
    """
    types = [*[pa.string()] * 4, pa.int32(), pa.binary(), pa.int64(), pa.string(), pa.bool_()]
    names = [*_FIELDS, "chunk_no", "chunk", "bytes_so_far", "digest_so_far", "last"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                system, place = fs.FileSystem.from_uri(path)
                with system.open_input_stream(place, compression=None) as raw:
                    opened = gzip.GzipFile(fileobj=raw) if path.endswith(".gz") else raw
                    rows, held = [], 0
                    for row in archive_records(io.BufferedReader(opened, CHUNK), chunk_bytes):
                        rows.append(row if with_payload else (*row[:5], b"", *row[6:]))
                        held += len(rows[-1][5]) + 200
                        if held >= BATCH_BYTES:
                            yield _table(rows, types, names)
                            rows, held = [], 0
                    if rows:
                        yield _table(rows, types, names)

    ship_code(archives.sparkSession)
    schema = ", ".join(f"{f} string" for f in _FIELDS)
    schema += ", chunk_no int, chunk binary, bytes_so_far bigint, digest_so_far string, last boolean"
    # One task for each archive. The list is a few bytes long, so Spark would merge its partitions
    # unless their number is given.
    tasks = max(1, archives.count())
    return archives.select("path").repartitionByRange(tasks, "path").mapInArrow(run, schema)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page into WARC archives and list the records read back from them."""
    folder = work_folder(spark, "archives")
    archives = write_archives(page_chunks(read_corpus(spark, data_dir, "pages")), folder)
    records = read_archives(archives, with_payload=False).filter("last")
    number = "try_cast(nullif({}, '') as bigint)"
    return records.select(
        F.expr(number.format("record_id")).alias("page_id"),
        F.col("bytes_so_far").alias("payload_bytes"),
        F.col("digest_so_far").alias("payload_digest"),
        "record_type",
        F.expr(number.format("refers_to")).alias("refers_to"),
    )
