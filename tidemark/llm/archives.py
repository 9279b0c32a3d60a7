"""Web archives with a two-level capture index.

Pages are written as WARC records, one gzip member each.  Every record gets an
index line keyed by its URL with the host reversed (``org,example)/path``), so
captures of one site lie together.  Sorted index lines are kept in compressed
blocks, and a sparse directory holds each block's first key.  Reading a capture
takes two binary searches, one small block and one range read of the archive.

Archives and index files are written through ``pyarrow.fs`` to shared storage
under names that no other task attempt uses; only files that a finished task
reports are ever read, so a lost executor leaves nothing half-written in use.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import join_path, scratch_path

#: Index lines in one compressed block.
BLOCK_LINES = 500
CRLF = b"\r\n"


def capture_key(url: Column) -> Column:
    """A URL with its host reversed and lower-cased: ``org,example)/path?query``.

    White space counts as ``%20`` and null as empty.
    """
    address = F.regexp_replace(F.regexp_replace(F.coalesce(url, F.lit("")), "^[A-Za-z][A-Za-z0-9+.-]*://", ""), r"\s", "%20")
    host = F.lower(F.regexp_extract(address, "^([^/?#]*)", 1))
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"),
                    F.regexp_extract(address, "^[^/?#]*(.*)$", 1))


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One gzip-compressed WARC record; a revisit names the record it repeats and holds no payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    header = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{'' if page is None else page}>",
              f"WARC-Target-URI: {' '.join((url or '').split())}", f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
              "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to is not None:
        header += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    return packer.compress(CRLF.join(h.encode() for h in header) + CRLF * 2 + block + CRLF * 2) + packer.flush()


def parse_record(data: bytes) -> tuple[dict[str, str], int, bytes]:
    """Header fields, full payload length and payload (empty for a revisit) of one compressed record."""
    head, _, rest = zlib.decompress(data, 31).partition(CRLF * 2)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(CRLF * 2)
    return fields, int(http.rpartition(b"Content-Length: ")[2]), payload


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


def _new_file(folder: str, suffix: str) -> tuple[str, pa.NativeFile]:
    system, inside = _open(folder)
    system.create_dir(inside, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    return join_path(folder, name), system.open_output_stream(f"{inside}/{name}", compression=None)


@lru_cache(maxsize=64)
def _reader(path: str) -> pa.NativeFile:
    system, inside = _open(path)
    return system.open_input_file(inside)


def _range(path: str, offset: int, length: int) -> bytes:
    return _reader(path).read_at(length, offset)


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0,
                   id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Write one record per page under ``folder`` and return ``(key, file, start, size)`` of each.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one with
    the largest id is a response and the others revisit it; repeated rows of one
    page are alike.  Null html is an empty payload.  A page without an id revisits a
    page that has one.
    """
    rows = pages.select(F.col(id_column).alias("page"), F.col(url_column).alias("url"),
                        F.encode(F.coalesce(F.col(html_column), F.lit("")), "UTF-8").alias("payload"))
    rows = rows.withColumn("sha", F.sha1("payload"))
    narrow = rows.where(F.length("payload") >= min_revisit_bytes).select("page", "sha").distinct()
    latest = narrow.groupBy("sha").agg(F.max("page").alias("refers_to"))
    repeats = narrow.join(latest, "sha").where(~F.col("page").eqNullSafe(F.col("refers_to")))
    repeats = repeats.select(F.col("page").alias("r_page"), F.col("sha").alias("r_sha"), "refers_to")
    marked = rows.join(repeats, F.col("page").eqNullSafe(F.col("r_page")) & (F.col("sha") == F.col("r_sha")), "left")

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, out, start = "", None, 0
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                if out is None:
                    path, out = _new_file(folder, ".warc.gz")
                data = record(row["page"], row["url"], row["payload"], row["refers_to"])
                out.write(data)
                found.append((row["key"], path, start, len(data)))
                start += len(data)
            yield pa.record_batch([list(c) for c in zip(*found, strict=True)] or [[]] * 4, schema=pa.schema(
                [("key", pa.string()), ("file", pa.string()), ("start", pa.int64()), ("size", pa.int64())]))
        if out is not None:
            out.close()

    key = F.concat_ws(" ", capture_key(F.col("url")), F.coalesce(F.col("page").cast("string"), F.lit("-")))
    return marked.select("page", "url", "payload", "refers_to", key.alias("key")).mapInArrow(
        written, "key string, file string, start long, size long")


def write_index(captures: DataFrame, folder: str) -> DataFrame:
    """Write sorted captures as compressed blocks; returns ``(first_key, file, directory, directory_size)`` per index file.

    Every index file ends with its sparse directory: the first key, start and size of each block.
    """
    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines: list[str] = []
        blocks: list[tuple[str, int, int]] = []
        path, out, start = "", None, 0

        def flush() -> None:
            nonlocal path, out, start
            if out is None:
                path, out = _new_file(folder, ".cdx")
            data = zlib.compress("\n".join(lines).encode())
            out.write(data)
            blocks.append((lines[0].split("\t", 1)[0], start, len(data)))
            start += len(data)
            lines.clear()

        for batch in batches:
            for row in batch.to_pylist():
                lines.append("\t".join(map(str, row.values())))
                if len(lines) == BLOCK_LINES:
                    flush()
        if lines:
            flush()
        if out is not None:
            data = zlib.compress("\n".join(f"{key}\t{at}\t{size}" for key, at, size in blocks).encode())
            out.write(data)
            out.close()
            yield pa.record_batch([[blocks[0][0]], [path], [start], [len(data)]], names=["first_key", "file", "directory", "directory_size"])

    ordered = captures.select("key", "file", "start", "size").repartitionByRange("key").sortWithinPartitions("key")
    return ordered.mapInArrow(written, "first_key string, file string, directory long, directory_size long")


@lru_cache(maxsize=4)
def _lines(path: str, start: int, size: int) -> tuple[list[str], list[tuple[str, int, int]]]:
    rows = [line.split("\t") for line in zlib.decompress(_range(path, start, size)).decode().split("\n")]
    return [r[0] for r in rows], [tuple(r[1:]) for r in rows]


def find(index: list[tuple[str, str, int, int]], firsts: list[str], key: str) -> Iterator[tuple[str, int, int]]:
    """``(file, start, size)`` of every capture with exactly this key.

    ``index`` has the index files in key order and ``firsts`` their first keys.  The
    search starts in the last block that begins before the key and goes on while
    blocks may still hold it.
    """
    part = max(bisect_right(firsts, key) - 1, 0)
    while part and firsts[part] == key:
        part -= 1
    while part < len(index) and firsts[part] <= key:
        _, path, at, size = index[part]
        starts, blocks = _lines(path, at, size)
        block = max(bisect_right(starts, key) - 1, 0)
        while block and starts[block] == key:
            block -= 1
        while block < len(blocks) and starts[block] <= key:
            keys, places = _lines(path, int(blocks[block][0]), int(blocks[block][1]))
            place = bisect_right(keys, key) - 1
            while place >= 0 and keys[place] == key:
                yield places[place][0], int(places[place][1]), int(places[place][2])
                place -= 1
            block += 1
        part += 1


def read_captures(requests: DataFrame, index: DataFrame, id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """Read the records of the requested pages back through the index.

    ``(page_id, payload_bytes, payload_digest, record_type, refers_to)``, a row per
    record.  Requests are sorted by key, so each task reads neighbouring blocks;
    repeated requests count once and unknown ones return nothing.  ``index`` has one
    row per index file.
    """
    files = sorted((r.first_key, r.file, r.directory, r.directory_size) for r in index.collect())
    firsts = [f[0] for f in files]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for key in batch["key"].to_pylist():
                for place in find(files, firsts, key):
                    fields, size, payload = parse_record(_range(*place))
                    page, digest = fields["WARC-Record-ID"][10:-1], fields["WARC-Payload-Digest"][5:]
                    if fields["WARC-Type"] == "response" and (payload_digest(payload) != digest or len(payload) != size):
                        raise OSError(f"damaged record of page {page} in {place[0]}")
                    refers_to = fields.get("WARC-Refers-To")
                    found.append((int(page) if page else None, size, digest, fields["WARC-Type"], int(refers_to[10:-1]) if refers_to else None))
            yield pa.record_batch([list(c) for c in zip(*found, strict=True)] or [[]] * 5, schema=pa.schema(
                [("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                 ("record_type", pa.string()), ("refers_to", pa.int64())]))

    key = F.concat_ws(" ", capture_key(F.col(url_column)), F.coalesce(F.col(id_column).cast("string"), F.lit("-")))
    # Keys are far smaller than the records they ask for: a stated number of tasks keeps Spark from merging them by size.
    tasks = int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    wanted = requests.select(key.alias("key")).distinct().repartitionByRange(tasks, "key").sortWithinPartitions("key")
    return wanted.mapInArrow(read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archive_round_trip(pages: DataFrame, min_revisit_bytes: int = 0, folder: str | None = None,
                       id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Archive every page, index the archives and read every record back.

    Files go to ``folder``, by default a new one under the session's checkpoint folder.
    """
    spark = pages.sparkSession
    folder = folder or scratch_path(spark, "archives")
    captures, index = join_path(folder, "captures"), join_path(folder, "index-files")
    write_archives(pages, join_path(folder, "warc"), min_revisit_bytes, id_column, url_column, html_column).write.parquet(captures)
    write_index(spark.read.parquet(captures), join_path(folder, "index")).write.parquet(index)
    return read_captures(pages, spark.read.parquet(index), id_column, url_column)
