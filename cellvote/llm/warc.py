"""WARC archives: a writer with revisit records and a splittable reader.

Records are gzip members of their own, so an archive can be read from any
record on. The reader gives tasks byte ranges of files. A task looks for gzip's
magic bytes in its range, and accepts a candidate only if it inflates to a WARC
header. It owns the records that start in its range and reads the last one to
its end, even beyond the range.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REVISIT_BYTES = 1000  # smaller payloads are always stored in full
RANGE_BYTES = 16 << 20
BLOCK_BYTES = 1 << 20
LEVEL = 3  # gzip level
MAGIC = b"\x1f\x8b\x08"

MANIFEST = "path string, bytes bigint, records bigint"
RECORD = (
    "record_type string, record_id string, target_uri string, refers_to string, payload_digest string, "
    "payload_bytes bigint, payload binary, path string, offset bigint"
)
_RECORD_ARROW = pa.schema([
    *[(n, pa.string()) for n in ("record_type", "record_id", "target_uri", "refers_to", "payload_digest")],
    ("payload_bytes", pa.int64()), ("payload", pa.binary()), ("path", pa.string()), ("offset", pa.int64()),
])


def plan_revisits(pages: DataFrame, key: str, payload: str) -> DataFrame:
    """``pages`` with _digest (SHA-1, hex), _size and _refers_to: the largest ``key`` with an equal payload, if another's.

    Only payloads that occur more than once are joined back, so their table stays small.
    """
    sized = pages.withColumns({"_digest": F.sha1(F.coalesce(payload, F.lit("")).cast("binary")), "_size": F.octet_length(F.coalesce(payload, F.lit(""))).cast("bigint")})
    large = sized.where(F.col("_size") >= REVISIT_BYTES).groupBy("_digest").agg(F.max(key).alias("_first"), F.count(F.lit(1)).alias("_n"))
    joined = sized.join(large.where("_n > 1").select("_digest", "_first"), "_digest", "left")
    return joined.withColumn("_refers_to", F.when(F.col("_first") != F.col(key), F.col("_first"))).drop("_first")


def _header(lines: list[tuple[str, str | None]]) -> bytes:
    text = "".join(f"{k}: {' '.join(v.split())}\r\n" for k, v in lines if v is not None)
    return text.encode("utf-8", "replace")


def _record(key, uri, payload, digest, size, refers_to) -> bytes:
    """One record as a gzip member. A revisit keeps the response's HTTP header and leaves out its body."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if refers_to is not None else http + (payload or "").encode("utf-8", "replace")
    head = b"WARC/1.1\r\n" + _header([
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", None if key is None else f"<urn:page:{key}>"), ("WARC-Target-URI", uri),
        ("WARC-Refers-To", None if refers_to is None else f"<urn:page:{refers_to}>"),
        ("WARC-Payload-Digest", f"sha1:{digest}"), ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ])
    packer = zlib.compressobj(LEVEL, zlib.DEFLATED, 31)
    return packer.compress(head + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def write_warc(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", payload: str = "html") -> DataFrame:
    """Writes one record per row of ``pages`` below ``folder`` and returns the manifest (path, bytes, records).

    ``folder`` is a URI that every executor reaches (file: on a shared mount, hdfs:, s3: or gs:). Of records with
    equal payloads of at least REVISIT_BYTES, that with the largest ``key`` is the response and the others revisit
    it. A task writes to a name of its own and then renames the file, so a repeated task leaves one whole file. A
    null payload is empty; null keys and URLs leave their header lines out.
    """
    rows = plan_revisits(pages, key, payload).select(
        F.col(key).cast("string").alias("key"), F.col(url).alias("url"),
        F.when(F.col("_refers_to").isNull(), F.col(payload)).alias("payload"), "_digest", "_size",
        F.col("_refers_to").cast("string").alias("refers_to"),
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        name = f"{root}/part-{TaskContext.get().partitionId():06d}.warc.gz"
        draft, size, records = f"{name}.{uuid.uuid4().hex}", 0, 0
        store.create_dir(root, recursive=True)
        with store.open_output_stream(draft, compression=None) as out:
            for batch in batches:
                for row in zip(*batch.columns, strict=True):
                    data = _record(*[v.as_py() for v in row])
                    out.write(data)
                    size, records = size + len(data), records + 1
        store.move(draft, name)
        yield pa.RecordBatch.from_pydict({"path": [name], "bytes": [size], "records": [records]})

    spark = pages.sparkSession
    # One row per file: this runs the job, and the reader gets exactly the files it wrote.
    return spark.createDataFrame(rows.mapInArrow(write, MANIFEST).collect(), MANIFEST)


def _starts(data: bytes, base: int, end: int) -> Iterator[int]:
    at = data.find(MAGIC)
    while 0 <= at and base + at < end:
        yield at
        at = data.find(MAGIC, at + 1)


def _is_record(source, at: int) -> bool:
    """Whether the bytes at ``at`` inflate to a WARC header."""
    try:
        return zlib.decompressobj(31).decompress(source.read_at(512, at), 16).startswith(b"WARC/")
    except zlib.error:
        return False


def _first_record(source, start: int, end: int) -> int | None:
    """Offset of the first record that starts in ``start``..``end``."""
    for base in range(start, end, BLOCK_BYTES):
        data = source.read_at(min(BLOCK_BYTES + len(MAGIC) - 1, source.size() - base), base)
        for at in _starts(data, base, min(end, base + BLOCK_BYTES)):
            if _is_record(source, base + at):
                return base + at
    return None


def read_range(source, start: int, end: int) -> Iterator[tuple[int, bytes]]:
    """(offset, content) of every record that starts in ``start``..``end``; ``source`` is a random-access file."""
    at = _first_record(source, start, end)
    while at is not None and at < end:
        inflate, parts, position = zlib.decompressobj(31), [], at
        while not inflate.eof:
            data = source.read_at(min(BLOCK_BYTES, source.size() - position), position)
            if not data:
                raise ValueError(f"record at {at} is cut off")
            parts.append(inflate.decompress(data))
            position += len(data)
        yield at, b"".join(parts)
        after = position - len(inflate.unused_data)
        at = after if after < end and _is_record(source, after) else _first_record(source, after, end)


def _urn(name: str | None) -> str | None:
    """The key inside <urn:page:...>."""
    return name and name.removeprefix("<urn:page:").removesuffix(">")


def parse_record(content: bytes) -> dict:
    """The fields of RECORD that a record's content gives; digest and size of a response are those of its payload."""
    head, _, block = content.partition(b"\r\n\r\n")
    named = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:] if ": " in line)
    http, _, payload = block[: int(named["Content-Length"])].partition(b"\r\n\r\n")
    response = named["WARC-Type"] == "response"
    length = next((int(x[15:]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:")), 0)
    return {
        "record_type": named["WARC-Type"], "record_id": _urn(named.get("WARC-Record-ID")), "target_uri": named.get("WARC-Target-URI"),
        "refers_to": _urn(named.get("WARC-Refers-To")), "payload": payload if response else None,
        "payload_digest": hashlib.sha1(payload).hexdigest() if response else named["WARC-Payload-Digest"].removeprefix("sha1:"),
        "payload_bytes": len(payload) if response else length,
    }


def read_warc(spark: SparkSession, files: DataFrame, folder: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Every record of ``files`` (path, bytes), as RECORD says; large files are read by several tasks.

    ``folder`` is any URI of the store that holds the paths. No files give no records.
    """
    starts = F.explode(F.sequence(F.lit(0).cast("bigint"), F.greatest(F.col("bytes") - 1, F.lit(0)), F.lit(range_bytes).cast("bigint")))
    ranges = files.where("bytes > 0").select("path", starts.alias("start"), "bytes")
    tasks = max(1, ranges.count())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = fs.FileSystem.from_uri(folder)[0]
        for batch in batches:
            for row in batch.to_pylist():
                with store.open_input_file(row["path"]) as source:
                    rows, size = [], 0
                    for at, content in read_range(source, row["start"], min(row["bytes"], row["start"] + range_bytes)):
                        rows.append(parse_record(content) | {"path": row["path"], "offset": at})
                        size += len(content)
                        if size >= BLOCK_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, schema=_RECORD_ARROW)
                            rows, size = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema=_RECORD_ARROW)

    return ranges.repartition(tasks).mapInArrow(read, RECORD)
