"""Web archives: WARC files, and an index of their captures in URL order.

Tasks write pages to WARC 1.1 files, one gzip member per record.  Of pages with equal
payloads one is stored, the others are short records that refer to it.  The index is
built from the files alone: each file gives a run of captures sorted by URL key and
time; runs are cut at common keys, and the pieces of all runs between two cuts
are merged by a loser tree.  So the whole is in global order, and a URL with very many
captures is spread over several merges.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import read_table, spread, stored
from tidemark.session import fresh_path
from tidemark.sinks.remote import open_folder

FILE_BYTES = 64 << 20
READ_BYTES = 1 << 15
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURE = ("url_key string, captured_at string, page_id long, url string, payload_bytes long, payload_digest string, "
           "record_type string, refers_to long, file string, offset long, length long")
_NAMES = [f.split()[0] for f in CAPTURE.split(", ")]
_RUN = f"{CAPTURE}, place long"


def url_key(url: str | None) -> str:
    """A URL's sort key: host from right to left, then path and query, so that pages of
    a site and of its subdomains stand together.  No URL has the empty key."""
    try:
        parts = urlsplit((url or "").strip())
        host = ",".join(reversed((parts.hostname or "").removeprefix("www.").split(".")))
        port = f":{parts.port}" if parts.port not in (None, 80, 443) else ""
    except ValueError:
        return url.strip().lower()
    if not host:
        return (url or "").strip().lower()
    return f"{host}{port}){parts.path or '/'}{'?' + parts.query if parts.query else ''}".lower()


def record(page_id: int | None, url: str | None, date: str, payload: bytes | None, size: int, digest: str,
           refers_to: int | None) -> bytes:
    """One WARC record; without ``payload`` it is a revisit of the record ``refers_to``."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    name = "" if page_id is None else page_id
    head = [f"WARC/1.1\r\nWARC-Type: {'revisit' if payload is None else 'response'}", f"WARC-Record-ID: <urn:page:{name}>",
            f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response"]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe=''.join(map(chr, range(33, 127))))}")
    if payload is None:
        head += [f"WARC-Profile: {SAME_PAYLOAD}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    block = http + (payload or b"")
    return "\r\n".join([*head, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def members(stream) -> Iterator[tuple[int, int, bytes]]:
    """Offset, length and content of each gzip member of a file, read in small pieces."""
    offset, rest = 0, stream.read(READ_BYTES)
    while rest:
        gzip, content, length = zlib.decompressobj(31), [], 0
        while not gzip.eof:
            if not rest:
                raise ValueError("the archive is cut short")
            content.append(gzip.decompress(rest))
            length += len(rest) - len(gzip.unused_data)
            rest = gzip.unused_data or stream.read(READ_BYTES)
        yield offset, length, b"".join(content)
        offset += length


def capture(content: bytes) -> tuple:
    """The index entry of a record, in the order of ``CAPTURE`` without the place."""
    head, _, block = content.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    kind = fields["WARC-Type"]
    size = len(payload)
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if kind == "revisit":
        size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    elif base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} is damaged")
    page, refers_to = (int(n) if (n := fields.get(f, "").removeprefix("<urn:page:").rstrip(">")) else None
                       for f in ("WARC-Record-ID", "WARC-Refers-To"))
    url = fields.get("WARC-Target-URI")
    return url_key(url), fields["WARC-Date"], page, url, size, digest, kind, refers_to


def order(key: str, date: str, page: int | None) -> tuple:
    return key, date, page is not None, page or 0


def merged(runs: list[list]) -> Iterator[tuple[int, int]]:
    """Run and place of every item of sorted ``runs``, in ascending order.

    A loser tree: each inner node keeps the run that lost there, so after the
    smallest item leaves, its run plays only the matches between its leaf and the root.
    Equal items come in the order of their runs.
    """
    count = len(runs)
    place = [0] * count
    losers: list[int | None] = [None] * count

    def before(a: int, b: int) -> bool:
        if place[a] == len(runs[a]) or place[b] == len(runs[b]):
            return place[b] == len(runs[b]) and (place[a] < len(runs[a]) or a < b)
        x, y = runs[a][place[a]], runs[b][place[b]]
        return x < y or x == y and a < b

    def play(run: int) -> int | None:
        node = (run + count) // 2
        while node:
            if losers[node] is None:  # the other side has not arrived yet
                losers[node] = run
                return None
            if before(losers[node], run):
                losers[node], run = run, losers[node]
            node //= 2
        return run

    winner = None
    for run in range(count):
        winner = play(run)
    while winner is not None and place[winner] < len(runs[winner]):
        yield winner, place[winner]
        place[winner] += 1
        winner = play(winner)


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   captured_at: str | None = None, least_bytes: int = 0, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write ``pages`` to WARC files below ``folder``; returns the list of files (``path``).

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with the
    largest id is stored; rows that share this id are all stored, and so are all of a
    group without ids.  A null payload counts as empty.  ``captured_at`` (ISO 8601,
    UTC) is the time of all records, now by default.  A repeated task writes files of new
    names, and only the listed ones count.
    """
    date = captured_at or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce(F.col(html_col), F.lit(""))
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), html.alias("html"),
                        F.sha1(html).alias("sha1"), F.octet_length(html).cast("long").alias("size"))
    stored_ids = (rows.where(F.col("size") >= least_bytes).groupBy("sha1", "size")
                  .agg(F.max("id").alias("first"), F.count("*").alias("n")).where("n > 1 AND first IS NOT NULL").drop("n"))
    placed = rows.join(stored_ids, ["sha1", "size"], "left")
    revisit = F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first"))
    placed = placed.select("id", "url", F.when(~revisit, F.col("html").cast("binary")).alias("payload"), "size",
                           F.unhex("sha1").alias("digest"), F.when(revisit, F.col("first")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = open_folder(folder)
        system.create_dir(root, recursive=True)
        out, size, paths = None, 0, []
        for batch in batches:
            for page, url, payload, length, digest, refers_to in zip(*batch.columns):
                if out is None or size >= file_bytes:
                    if out is not None:
                        out.close()
                    paths.append(f"{root}/{uuid.uuid4().hex}.warc.gz")
                    out, size = system.open_output_stream(paths[-1], compression=None), 0
                gzip = zlib.compressobj(3, zlib.DEFLATED, 31)
                content = record(page.as_py(), url.as_py(), date, payload.as_py(), length.as_py(),
                                 base64.b32encode(digest.as_py()).decode(), refers_to.as_py())
                size += out.write(gzip.compress(content) + gzip.flush())
        if out is not None:
            out.close()
        yield pa.RecordBatch.from_arrays([pa.array(paths, pa.string())], ["path"])

    return stored(placed.mapInArrow(write, "path string"), "warc-files")


def index_archives(files: DataFrame, folder: str) -> DataFrame:
    """All captures in the listed WARC files, in global order of URL key, time and page."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, _ = open_folder(folder)
        for batch in batches:
            for path in batch.column(0).to_pylist():
                with system.open_input_stream(path, compression=None) as stream:
                    run = [(*capture(content), path, offset, length) for offset, length, content in members(stream)]
                run.sort(key=lambda c: order(*c[:3]))
                yield pa.RecordBatch.from_pylist([dict(zip(_NAMES, c), place=i) for i, c in enumerate(run)], schema=schema)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, schema).combine_chunks()
        starts, runs, last = [], [], None
        for i, (file, *key) in enumerate(zip(*(table[c].to_pylist() for c in ("file", "url_key", "captured_at", "page_id")))):
            if file != last:
                starts.append(i)
                runs.append([])
                last = file
            runs[-1].append(order(*key))
        if runs:
            yield from table.take([starts[run] + place for run, place in merged(runs)]).drop_columns("place").to_batches()

    kinds = {"string": pa.string(), "long": pa.int64()}
    schema = pa.schema([(f.split()[0], kinds[f.split()[1]]) for f in _RUN.split(", ")])
    runs = stored(spread(files).mapInArrow(read, _RUN), "warc-runs")
    ranges = runs.repartitionByRange("url_key", "captured_at", "page_id").sortWithinPartitions("file", "place")
    return ranges.mapInArrow(merge, CAPTURE)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to web archives, and the index of the captures found in them."""
    folder = fresh_path(spark, "warc")
    captures = index_archives(write_archives(read_table(spark, data_dir, "pages"), folder), folder)
    return captures.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "offset", "length")
