"""WARC archives of web pages, written with an index and read by it.

Writing: each task puts its pages into archives of its own, every record compressed by itself, and
returns one index row per record: where it lies, its length, URL and digest. The index is a Parquet
table that Spark commits, so archives of lost or repeated attempts are never read. Pages with equal
payloads are stored once; the others are short revisit records that refer to it.

Reading: index rows are selected first, with any DataFrame filter. Tasks then read only the byte
ranges of those records, in order of place, neighbouring ones at once.

Archives lie in any store that both Spark and ``pyarrow.fs`` reach: a shared disk, HDFS, S3 or GCS.
"""

from __future__ import annotations

import base64
import zlib
from collections.abc import Iterator
from hashlib import sha1

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: An archive is closed once it is this long.
ARCHIVE_BYTES = 1 << 30
#: Ranges this close are read at once, up to so many bytes.
GAP_BYTES, READ_BYTES = 64 << 10, 8 << 20
#: Bytes of one archive that one task reads.
SHARE_BYTES = 128 << 20
#: Shorter payloads are always stored whole.
LEAST_SHARED = 1000

_INDEX = "page_id long, url string, record_type string, payload_digest string, archive string, offset long, length long"
_RECORD = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
           "payload binary")
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_IDENTITY = "urn:page:"


def _plain(url: str) -> str:
    """A URL that fits a header line: white space and control characters percent-encoded."""
    return "".join("".join(f"%{b:02X}" for b in c.encode()) if c.isspace() or not c.isprintable() else c for c in url)


def record(page_id: int | None, url: str | None, payload: bytes, digest: bytes, refers_to: int | None = None) -> bytes:
    """One WARC record, a response with its payload or a revisit that refers to another page's."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http + (payload if refers_to is None else b"")
    name = lambda i: f"<{_IDENTITY}{'' if i is None else i}>"
    headers = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {name(page_id)}",
        "WARC-Date: 1970-01-01T00:00:00Z", *([] if url is None else [f"WARC-Target-URI: {_plain(url)}"]),
        f"WARC-Payload-Digest: sha1:{base64.b32encode(digest).decode()}",
        *([] if refers_to is None else [f"WARC-Refers-To: {name(refers_to)}", f"WARC-Profile: {_REVISIT}"]),
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def parse(raw: bytes) -> dict:
    """What ``record`` has written, as a row of ``read``. Fails if the payload doesn't match its
    digest."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = next(int(line.split(b": ")[1]) for line in http.split(b"\r\n") if line.startswith(b"Content-Length: "))
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:"))
    whole = fields["WARC-Type"] == "response"
    if whole and (len(payload) != size or sha1(payload).digest() != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")

    def page(field: str) -> int | None:
        number = fields.get(field, "").removeprefix(f"<{_IDENTITY}").removesuffix(">")
        return int(number) if number else None

    return {"page_id": page("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
            "refers_to": page("WARC-Refers-To"), "payload_bytes": size, "payload_digest": digest.hex(), "payload": payload if whole else None}


def _compressed(raw: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, 16 + zlib.MAX_WBITS)
    return packer.compress(raw) + packer.flush()


def _write(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = FileSystem.from_uri(folder)
        task, archives, out, at = TaskContext.get(), 0, None, 0
        for batch in batches:
            rows = []
            for page_id, url, html, kept in zip(*(c.to_pylist() for c in batch.columns)):
                payload = (html or "").encode()
                digest = sha1(payload).digest()
                refers_to = None if kept == page_id else kept
                packed = _compressed(record(page_id, url, payload, digest, refers_to))
                if out is None or at >= ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                    # Every attempt of a task has its own archives.
                    name, at = f"pages-{task.partitionId():06d}-{task.taskAttemptId()}-{archives}.warc.gz", 0
                    out, archives = store.open_output_stream(f"{root}/{name}", compression=None), archives + 1
                out.write(packed)
                rows.append((page_id, url, "response" if refers_to is None else "revisit", digest.hex(), name, at, len(packed)))
                at += len(packed)
            yield _batch(rows, _INDEX)
        if out is not None:
            out.close()

    return run


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    names, types = zip(*(c.split() for c in schema.split(", ")))
    columns = zip(*rows) if rows else [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[t]) for c, t in zip(columns, types)], list(names))


def write(pages: DataFrame, folder: str) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) to the new folder ``folder``: archives under
    ``archives`` and their index under ``index``.

    A null ``html`` is an empty payload. Of equal payloads of ``LEAST_SHARED`` bytes or more, the page
    with the largest id is stored, the others refer to it; pages that share that id are all stored. A
    page without an id is stored unless an equal one has an id.
    """
    spark = pages.sparkSession
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    digest = F.when(F.octet_length("html") >= LEAST_SHARED, F.sha1("html"))
    shared = pages.select("page_id", digest.alias("digest")).where("digest IS NOT NULL").groupBy("digest").agg(
        F.max("page_id").alias("kept"), F.count("*").alias("n"))
    # Stored, so that the join below knows its size: texts are shuffled only if it is large.
    shared.where("n > 1").select("digest", "kept").write.parquet(f"{folder}/shared")
    rows = pages.withColumn("digest", digest).join(spark.read.schema("digest string, kept long").parquet(f"{folder}/shared"), "digest", "left")
    FileSystem.from_uri(folder)[0].create_dir(FileSystem.from_uri(f"{folder}/archives")[1])
    index = rows.select("page_id", "url", "html", F.coalesce("kept", "page_id")).mapInArrow(_write(f"{folder}/archives"), _INDEX)
    index.write.parquet(f"{folder}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record: ``page_id``, ``url``, ``record_type``, ``payload_digest``, and where it lies."""
    return spark.read.schema(_INDEX).parquet(f"{folder}/index")


def ranges(places: list[tuple[int, int]]) -> list[list[tuple[int, int]]]:
    """Group records, given as sorted offsets and lengths, that are read at once."""
    groups: list[list[tuple[int, int]]] = []
    for offset, length in places:
        if groups:
            first, last = groups[-1][0], groups[-1][-1]
            if offset - sum(last) <= GAP_BYTES and offset + length - first[0] <= READ_BYTES:
                groups[-1].append((offset, length))
                continue
        groups.append([(offset, length)])
    return groups


def _read(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = FileSystem.from_uri(folder)
        for batch in batches:
            places: dict[str, list[tuple[int, int]]] = {}
            for archive, *place in zip(*(batch.column(c).to_pylist() for c in ("archive", "offset", "length"))):
                places.setdefault(archive, []).append(tuple(place))
            for archive, own in places.items():
                with store.open_input_file(f"{root}/{archive}") as file:
                    for group in ranges(own):
                        start = group[0][0]
                        raw = file.read_at(sum(group[-1]) - start, start)
                        found = [parse(zlib.decompress(raw[a - start:a - start + n], 16 + zlib.MAX_WBITS)) for a, n in group]
                        yield _batch([tuple(r.values()) for r in found], _RECORD)

    return run


def read(selected: DataFrame, folder: str) -> DataFrame:
    """The records of ``selected`` rows of the index of ``folder``: ``page_id``, ``url``,
    ``record_type``, ``refers_to`` (the page that a revisit repeats), ``payload_bytes``,
    ``payload_digest`` (SHA-1) and ``payload``, which revisits don't hold. Size and digest are those of
    the whole payload for both. Rows selected twice are read twice."""
    parts = int(selected.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    share = F.floor(F.col("offset") / SHARE_BYTES)
    placed = selected.select("archive", "offset", "length").repartition(parts, "archive", share).sortWithinPartitions("archive", "offset")
    return placed.mapInArrow(_read(f"{folder}/archives"), _RECORD)
