"""WARC archives with a two-level capture index.

Each task writes one archive of separately compressed records and returns where
every record lies. The captures are then sorted by url key (host labels reversed,
then the path) and written as compressed blocks; a directory keeps the first and
last key of each block. A look-up searches the directory, then the block, and
reads just the byte range of the record.

Archives and blocks go to a folder that all executors share, through pyarrow's
file systems, so it may be a local mount, HDFS or an object store. A file is named
anew by each attempt of a task, and only files named in a finished task's rows are
ever read.
"""

from __future__ import annotations

import bisect
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.session import new_work_dir

CAPTURES_PER_BLOCK = 3000
CAPTURE = "url_key string, page_id long, file string, position long, size int"
RECORD = ("page_id long, url string, payload binary, payload_bytes long, payload_digest string, "
          "record_type string, refers_to long")
_DATE = "1970-01-01T00:00:00Z"  # pages carry no capture time


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if re.match(r"\w+:", path) else f"file://{path}")


def url_key(url: str | None) -> str:
    """Sort key of a url: host labels from the right, then the rest; empty for NULL."""
    host, slash, rest = (url or "").partition("://")[2].partition("/")
    return ",".join(reversed(host.lower().split("."))) + ")" + slash + rest if url else ""


def _record(page_id: int | None, url: str | None, payload: bytes | None, size: int, digest: str,
            first: int | None) -> bytes:
    """One compressed record; a revisit has headers only."""
    body = b"" if first is not None else payload or b""
    head = {
        "WARC-Type": "response" if first is None else "revisit", "WARC-Date": _DATE,
        "WARC-Record-ID": f"<urn:page:{page_id}>", "WARC-Target-URI": re.sub(r"[\r\n]", "", url) if url else None,
        "WARC-Payload-Digest": f"sha256:{digest}", "WARC-Refers-To": None if first is None else f"<urn:page:{first}>",
        "X-Payload-Length": size, "Content-Type": "text/html", "Content-Length": len(body)}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    pack = zlib.compressobj(1, wbits=31)
    return pack.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + body + b"\r\n\r\n") + pack.flush()


def parse_record(data: bytes) -> dict:
    """Fields of one compressed record, as in RECORD; the digest of a response is that of its bytes."""
    head, _, rest = zlib.decompress(data, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    page, first = (re.search(r"page:(-?\d+)", fields.get(n, "")) for n in ("WARC-Record-ID", "WARC-Refers-To"))
    payload = rest[:int(fields["Content-Length"])] if first is None else None
    return {
        "page_id": int(page[1]) if page else None, "url": fields.get("WARC-Target-URI"), "payload": payload,
        "payload_bytes": len(payload) if first is None else int(fields["X-Payload-Length"]),
        "payload_digest": hashlib.sha256(payload).hexdigest() if first is None
        else fields["WARC-Payload-Digest"].removeprefix("sha256:"),
        "record_type": fields["WARC-Type"], "refers_to": int(first[1]) if first else None}


def write_archives(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url",
                   html: str = "html", smallest_revisit: int = 100) -> DataFrame:
    """Write a record per page under ``folder``; returns the captures (see CAPTURE).

    Of pages with equal payloads of at least ``smallest_revisit`` bytes, the one
    with the smallest id holds the payload and the others refer to it. A NULL
    page is an empty payload. Rows without an id, or repeating one, keep a full
    record each. Other columns are ignored.
    """
    spark = pages.sparkSession
    rows = pages.select(F.col(f"`{page_id}`").cast("long").alias("page_id"), F.col(f"`{url}`").alias("url"),
                        F.coalesce(F.col(f"`{html}`"), F.lit("")).cast("binary").alias("payload"))
    digests = f"{folder}/digests"
    rows.select("page_id", F.sha2("payload", 256).alias("digest"), F.octet_length("payload").alias("size")) \
        .filter((F.col("size") >= smallest_revisit) & F.col("page_id").isNotNull()).write.parquet(digests)
    large = spark.read.parquet(digests)
    first = large.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).filter("n > 1")
    revisits = f"{folder}/revisits"
    large.join(first, "digest").filter("page_id > first").select("page_id", "first").distinct().write.parquet(revisits)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _open(folder)
        system.create_dir(f"{root}/archives")
        name, at, out = f"archives/{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            made = []
            for page, link, payload, earlier in zip(*(c for c in batch.columns), strict=True):
                page, link, payload, earlier = (x.as_py() for x in (page, link, payload, earlier))
                record = _record(page, link, payload, len(payload), hashlib.sha256(payload).hexdigest(), earlier)
                out = out or system.open_output_stream(f"{root}/{name}", compression=None)
                out.write(record)
                made.append((url_key(link), page, name, at, len(record)))
                at += len(record)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*made, strict=True) if made else [()] * 5,
                                                (pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int32()),
                                                strict=True)],
                names=["url_key", "page_id", "file", "position", "size"])
        if out:
            out.close()

    captures = f"{folder}/captures"
    rows.join(spark.read.parquet(revisits), "page_id", "left").select("page_id", "url", "payload", "first") \
        .mapInArrow(write, CAPTURE).write.parquet(captures)
    return spark.read.parquet(captures)


def write_index(captures: DataFrame, folder: str) -> DataFrame:
    """Sort captures into compressed blocks; returns the directory (first, last, file, position, size, captures)."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _open(folder)
        system.create_dir(f"{root}/index")
        name, at, held, out, made = f"index/{uuid.uuid4().hex}.gz", 0, [], None, []

        def flush(rows: list[tuple]) -> None:
            nonlocal at, out
            block = zlib.compress("\n".join("\t".join(map(str, r)) for r in rows).encode(), 6)
            out = out or system.open_output_stream(f"{root}/{name}", compression=None)
            out.write(block)
            made.append((rows[0][0], rows[-1][0], name, at, len(block), len(rows)))
            at += len(block)

        for batch in batches:
            held += zip(*(c.to_pylist() for c in batch.columns), strict=True)
            while len(held) >= CAPTURES_PER_BLOCK:
                flush(held[:CAPTURES_PER_BLOCK])
                del held[:CAPTURES_PER_BLOCK]
        if held:
            flush(held)
        if out:
            out.close()
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[i] for r in made], t) for i, t in enumerate(
                (pa.string(), pa.string(), pa.string(), pa.int64(), pa.int32(), pa.int32()))],
            names=["first", "last", "file", "position", "size", "captures"])

    directory = f"{folder}/directory"
    key = F.regexp_replace("url_key", r"[\t\n\r]", " ").alias("url_key")
    captures.select(key, "page_id", "file", "position", "size") \
        .repartitionByRange("url_key", "page_id").sortWithinPartitions("url_key", "page_id") \
        .mapInArrow(write, "first string, last string, file string, position long, size int, captures int") \
        .write.parquet(directory)
    return captures.sparkSession.read.parquet(directory)


def _read(system: fs.FileSystem, path: str, position: int, size: int) -> bytes:
    with system.open_input_file(path) as file:
        return file.read_at(size, position)


def _block(system: fs.FileSystem, root: str, file: str, position: int, size: int) -> list[list[str]]:
    text = zlib.decompress(_read(system, f"{root}/{file}", position, size)).decode()
    return [line.split("\t") for line in text.split("\n")]


def _records(rows: Iterable[dict]) -> pa.RecordBatch:
    rows = list(rows)
    kinds = {"page_id": pa.int64(), "url": pa.string(), "payload": pa.binary(), "payload_bytes": pa.int64(),
             "payload_digest": pa.string(), "record_type": pa.string(), "refers_to": pa.int64()}
    return pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], t) for n, t in kinds.items()], names=list(kinds))


def read_archives(directory: DataFrame, folder: str) -> DataFrame:
    """All records (see RECORD), found through the index and read file by file in order of position."""
    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _open(folder)
        for batch in batches:
            for row in batch.to_pylist():
                lines = _block(system, root, row["file"], row["position"], row["size"])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x[2] for x in lines]), pa.array([int(x[3]) for x in lines], pa.int64()),
                     pa.array([int(x[4]) for x in lines], pa.int32())], names=["file", "position", "size"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _open(folder)
        name, file = None, None
        for batch in batches:
            found, held = [], 0
            for row in batch.to_pylist():
                if row["file"] != name:
                    name, file = row["file"], system.open_input_file(f"{root}/{row['file']}")
                found.append(parse_record(file.read_at(row["size"], row["position"])))
                held += found[-1]["payload_bytes"]
                if held > 8_000_000:
                    yield _records(found)
                    found, held = [], 0
            yield _records(found)

    # The places are few bytes but the archives many: with a number given, Spark doesn't merge the tasks.
    tasks = int(directory.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return directory.mapInArrow(places, "file string, position long, size int") \
        .repartition(tasks, "file").sortWithinPartitions("file", "position").mapInArrow(read, RECORD)


def look_up(directory: DataFrame, folder: str, urls: list[str]) -> DataFrame:
    """Records of the given urls (a short list, sent to every task), by binary search and range reads."""
    wanted = sorted({re.sub(r"[\t\n\r]", " ", url_key(u)) for u in urls})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _open(folder)
        for batch in batches:
            for row in batch.to_pylist():
                keys = wanted[bisect.bisect_left(wanted, row["first"]):bisect.bisect_right(wanted, row["last"])]
                lines = _block(system, root, row["file"], row["position"], row["size"]) if keys else []
                for key in keys:
                    at = bisect.bisect_left(lines, key, key=lambda x: x[0])
                    while at < len(lines) and lines[at][0] == key:
                        _, _, name, position, size = lines[at]
                        yield _records([parse_record(_read(system, f"{root}/{name}", int(position), int(size)))])
                        at += 1

    return directory.mapInArrow(read, RECORD)


def archive_pages(pages: DataFrame, folder: str | None = None, **columns: str) -> tuple[DataFrame, str]:
    """Write archives and index under ``folder`` (a new shared one by default); returns the directory and folder."""
    folder = folder or new_work_dir(pages.sparkSession, "warc")
    return write_index(write_archives(pages, folder, **columns), folder), folder
