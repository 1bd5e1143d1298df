"""CSV records that span lines, read from large files by many tasks.

A line feed ends a record unless it stands in quotes, and whether a byte
stands in quotes depends on all quotes before it.  So tasks first count the
quotes of their byte range; the sums over the ranges before tell each range
whether it starts within quotes.  Then every task reads the records that
start in its range.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.io import checkpoint_root
from tidemark.sources.files import binary_files
from tidemark.sources.fs import filesystem_and_path

RANGE_BYTES = 32 << 20
CHUNK_BYTES = 1 << 20
BATCH_ROWS = 10_000
QUOTE, LINE_FEED = 34, 10


def _record_ends(data: bytes, quoted: bool):
    """Positions of the line feeds outside quotes, and whether the data end within quotes."""
    import numpy as np

    codes = np.frombuffer(data, np.uint8)
    inside = np.bitwise_xor.accumulate(codes == QUOTE) ^ quoted
    return np.flatnonzero((codes == LINE_FEED) & ~inside), bool(inside[-1]) if len(data) else quoted


def _first_record(file, at: int, size: int, quoted: bool) -> int:
    """Where the first record at or after byte ``at`` starts; ``size`` if there is none."""
    if at in (0, size):
        return at
    file.seek(at - 1)
    if file.read(1) == b"\n" and not quoted:
        return at
    while data := file.read(CHUNK_BYTES):
        ends, quoted = _record_ends(data, quoted)
        if len(ends):
            return at + int(ends[0]) + 1
        at += len(data)
    return size


def _count_quotes(batches: Iterator) -> Iterator:
    """Whether each byte range has an odd number of quotes."""
    import pyarrow as pa

    for batch in batches:
        odd = []
        for path, start, end in zip(*[batch.column(c).to_pylist() for c in ("path", "start", "end")]):
            filesystem, name = filesystem_and_path(path)
            with filesystem.open_input_file(name) as file:
                file.seek(start)
                count = 0
                for at in range(start, end, CHUNK_BYTES):
                    count += file.read(min(CHUNK_BYTES, end - at)).count(b'"')
                odd.append(count % 2)
        yield batch.append_column("odd", pa.array(odd, pa.int32()))


def _split_records(batches: Iterator) -> Iterator:
    """The records that start in each byte range, without their line feeds."""
    import numpy as np
    import pyarrow as pa
    import pyarrow.compute as pc

    names = ["path", "start", "end", "size", "starts_quoted", "ends_quoted"]
    for batch in batches:
        for path, start, end, size, starts_quoted, ends_quoted in zip(*[batch.column(c).to_pylist() for c in names]):
            filesystem, name = filesystem_and_path(path)
            with filesystem.open_input_file(name) as file:
                first, last = _first_record(file, start, size, starts_quoted), _first_record(file, end, size, ends_quoted)
                file.seek(first)
                data = file.read(last - first)
            if not data:
                continue
            ends = _record_ends(data, False)[0] + 1
            if not len(ends) or ends[-1] < len(data):
                ends = np.append(ends, len(data))
            offsets = pa.array(np.append(0, ends), pa.int32())
            lines = pa.Array.from_buffers(pa.binary(), len(ends), [None, offsets.buffers()[1], pa.py_buffer(data)])
            lines = pc.ascii_rtrim(lines.cast(pa.string()), "\n")
            places = pa.array(first + np.append(0, ends[:-1]), pa.int64())
            for i in range(0, len(lines), BATCH_ROWS):
                part = lines[i : i + BATCH_ROWS]
                yield pa.RecordBatch.from_arrays([pa.array([path] * len(part)), places[i : i + BATCH_ROWS], part], ["path", "start", "line"])


def csv_records(spark: SparkSession, path: str, path_glob: str | None = None, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """The records of uncompressed CSV files: ``path``, ``start`` (its first byte in the file) and ``line``.

    ``line`` holds the whole record, line breaks in quotes included.  A file
    may have any size; an empty one has no records.  A file whose quotes don't
    pair up is an error, as nobody can tell where its records end.
    """
    checkpoint_root(spark)
    files = binary_files(spark, path, path_glob).select("path", F.col("length").alias("size")).filter("size > 0")
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(range_bytes).cast("long")))
    ranges = files.select("path", "size", starts.alias("start")).withColumn("end", F.least(F.col("start") + range_bytes, "size"))
    tasks = max(ranges.count(), 1)
    counted = ranges.repartition(tasks).mapInArrow(_count_quotes, "path string, size long, start long, end long, odd int").checkpoint()
    broken = counted.groupBy("path").agg(F.sum("odd").alias("odd")).filter("odd % 2 = 1").first()
    if broken:
        raise ValueError(f"unpaired quotes in {broken['path']}")
    quotes = F.sum("odd").over(Window.partitionBy("path").orderBy("start"))
    placed = counted.withColumn("quotes", quotes).select(
        "path", "size", "start", "end", ((F.col("quotes") - F.col("odd")) % 2 == 1).alias("starts_quoted"), (F.col("quotes") % 2 == 1).alias("ends_quoted")
    )
    return placed.repartition(tasks).mapInArrow(_split_records, "path string, start long, line string")
