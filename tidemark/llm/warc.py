"""Web archives in the WARC format: written by many tasks, and read by byte ranges.

Every record is a gzip member of its own, so a file can be entered at any
record.  A reading task owns the records that start in its byte range.  It
looks for the signature of gzip and takes a place for a record's start if the
records from there on follow each other without a gap.
"""

from __future__ import annotations

import base64
import hashlib
import io
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidemark.llm.layout import stored
from tidemark.sources.files import binary_files
from tidemark.sources.fs import filesystem_and_path, write_file_atomically

SUFFIX = ".warc.gz"
# Ids are kept in the records' URIs.
RECORD_URI = "urn:record:"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
GZIP_START = b"\x1f\x8b\x08"
VERSION_START = b"WARC/1."
# Compressed data can hold other files as they are, in blocks of at most this many bytes.
# So records that follow each other for longer are no such content.
STORED_BLOCK = 65_535
READ_BYTES = 1 << 16
FETCH_BYTES = 1 << 20
RANGE_BYTES = 64 << 20
FILE_BYTES = 1 << 30
BATCH_BYTES = 16 << 20
RECORD_SCHEMA = (
    "record_id string, record_type string, refers_to string, url string, payload_digest string, payload_bytes long, payload binary"
)


def first_of_payload(df: DataFrame, id_col: str, payload_col: str, least_bytes: int = 0) -> DataFrame:
    """Add ``refers_to``: the least id with the same payload, where that is not the row's own.

    Payloads are NULL (as good as empty) or binary; those shorter than
    ``least_bytes`` refer to nothing.  Rows with a payload's least id don't
    either.  The least ids are found by partial aggregation, so a payload that
    a third of all rows share is no group of its own.
    """
    payload = F.coalesce(payload_col, F.lit(b"").cast("binary"))
    keyed = df.withColumn("_payload", F.when(F.octet_length(payload) >= least_bytes, F.sha2(payload, 256)))
    least = keyed.filter("_payload IS NOT NULL").groupBy("_payload").agg(F.min(id_col).alias("_first"), F.count(F.lit(1)).alias("_rows"))
    repeated = least.filter("_rows > 1").drop("_rows")
    later = F.when(F.col("_first") != F.col(id_col), F.col("_first"))
    return keyed.join(repeated, "_payload", "left").withColumn("refers_to", later).drop("_payload", "_first")


def _record(record_id: str | None, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One record as a gzip member; a revisit holds the headers of its response only."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{RECORD_URI}{'' if record_id is None else record_id}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if url is not None:
        # A line break would end the field; URLs hold none unless they are broken.
        fields["WARC-Target-URI"] = url.replace("\r", "%0D").replace("\n", "%0A")
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<{RECORD_URI}{refers_to}>", "WARC-Profile": SAME_PAYLOAD}
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items()) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def write_warc(records: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write records to ``.warc.gz`` files in ``folder``; returns the table of files, already written.

    ``records`` has ``record_id``, ``url``, ``payload`` (NULL: empty) and
    ``refers_to``; a record with the latter is a revisit, without payload.
    ``date`` is the time of the crawl.  Files are named by task, so a task that
    runs again after a loss replaces its own files.  No rows give no files.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        filesystem, root = filesystem_and_path(folder)
        task = TaskContext.get().partitionId()
        rows = (row for batch in batches for row in zip(*[column for column in batch.columns]))
        row = next(rows, None)
        part = 0

        def members() -> Iterator[bytes]:
            """Records until the file is full."""
            nonlocal row
            size = 0
            while row is not None and size < FILE_BYTES:
                record_id, url, payload, refers_to = (value.as_py() for value in row)
                member = _record(record_id, url, payload or b"", refers_to, date)
                size += len(member)
                row = next(rows, None)
                yield member

        while row is not None:
            name = f"part-{task:05d}-{part:04d}{SUFFIX}"
            size, _ = write_file_atomically(filesystem, f"{root}/{name}", members())
            part += 1
            yield pa.RecordBatch.from_pydict({"file_name": [name], "size": [size]})

    text = [F.col(c).cast("string").alias(c) for c in ("record_id", "url")]
    rows = records.select(*text, "payload", F.col("refers_to").cast("string").alias("refers_to"))
    # The list of files is stored, so that reading it writes nothing again.
    return stored(rows.mapInArrow(run, "file_name string, size long"), "warc-files")


class _Members:
    """The gzip members of a file from some place on."""

    def __init__(self, file, at: int):
        file.seek(at)
        self.file, self.at, self.ahead = file, at, b""

    def next(self, most: int | None = None) -> bytes | None:
        """The next member's content, or its first ``most`` bytes; None at the end of the file.

        Raises ``zlib.error`` or ``EOFError`` where no whole member starts.
        """
        data = self.ahead or self.file.read(READ_BYTES)
        if not data:
            return None
        unpacker, parts, size = zlib.decompressobj(31), [], 0
        while True:
            size += len(data)
            content = unpacker.decompress(data)
            if most is None or sum(map(len, parts)) < most:
                parts.append(content)
            if unpacker.eof:
                break
            data = self.file.read(READ_BYTES)
            if not data:
                raise EOFError("the file ends within a record")
        self.ahead = unpacker.unused_data
        self.at += size - len(self.ahead)
        return b"".join(parts)[:most]


def _starts_here(file, at: int) -> bool:
    """Whether a record starts at this byte: from it on, records follow each other to the end or for long enough."""
    members = _Members(file, at)
    try:
        while members.at - at <= STORED_BLOCK:
            content = members.next(len(VERSION_START))
            if content is None:
                return members.at > at
            if content != VERSION_START:
                return False
    except (zlib.error, EOFError):
        return False
    return True


def _first_start(file, start: int, end: int) -> int | None:
    """The first byte from ``start`` and before ``end`` where a record starts."""
    at, held = start, b""
    while at < end:
        file.seek(at)
        held = file.read(min(READ_BYTES, end - at) + len(GZIP_START) - 1)
        found = held.find(GZIP_START)
        while found >= 0:
            if _starts_here(file, at + found):
                return at + found
            found = held.find(GZIP_START, found + 1)
        at += READ_BYTES
    return None


def _fields(head: bytes) -> dict[str, str]:
    """The named fields of a header, by lower-case name."""
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def _parsed(content: bytes) -> tuple:
    """The columns of RECORD_SCHEMA."""
    head, _, rest = content.partition(b"\r\n\r\n")
    fields = _fields(head)
    block = rest[: int(fields["content-length"])]
    size = len(block)
    if fields.get("content-type", "").startswith("application/http"):
        http, _, block = block.partition(b"\r\n\r\n")
        size = int(_fields(http).get("content-length", len(block)))
    names = [fields.get(name, "").strip("<>").removeprefix(RECORD_URI) or None for name in ("warc-record-id", "warc-refers-to")]
    kind = fields.get("warc-type")
    digest = fields.get("warc-payload-digest", "").partition(":")[2] or None
    return names[0], kind, names[1], fields.get("warc-target-uri"), digest, size, None if kind == "revisit" else block


def records_between(path: str, start: int, end: int) -> Iterator[tuple]:
    """The records that start in a byte range of a file."""
    filesystem, name = filesystem_and_path(path)
    with io.BufferedReader(filesystem.open_input_file(name), FETCH_BYTES) as file:
        first = _first_start(file, start, end)
        if start == 0 and end > 0 and first != 0:
            raise ValueError(f"not a WARC file of gzip members: {path}")
        if first is None:
            return
        members = _Members(file, first)
        while members.at < end:
            content = members.next()
            if content is None:
                return
            yield _parsed(content)


def read_warc(spark: SparkSession, folder: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """All records of the ``.warc.gz`` files in a folder, with the columns of RECORD_SCHEMA.

    ``payload_bytes`` and ``payload_digest`` are those of the full payload,
    also for a revisit, whose ``payload`` is NULL.  A file of any size is
    read by many tasks, ``range_bytes`` each; one that is cut short or damaged
    is an error.  A folder without such files gives no rows.
    """
    files = binary_files(spark, folder, f"*{SUFFIX}").select("path", "length").filter("length > 0")
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(range_bytes).cast("long")))
    ranges = files.select("path", "length", starts.alias("start"))
    tasks = ranges.count()

    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

        for given in batches:
            for path, length, start in zip(*[column.to_pylist() for column in given.columns]):
                for record in records_between(path, start, min(start + range_bytes, length)):
                    rows.append(record)
                    size += len(record[-1] or b"")
                    if size >= BATCH_BYTES or len(rows) >= 10_000:
                        yield batch()
                        rows, size = [], 0
        if rows:
            yield batch()

    return ranges.repartition(max(tasks, 1)).mapInArrow(run, RECORD_SCHEMA)
