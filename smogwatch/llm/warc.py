"""Web archives: write pages as WARC records, and read archives back as ordered capture histories.

Each task writes archives of its own, a gzip member for each record. A payload that other pages
have too is stored once, with the page of the least id; the others are short `revisit` records that
name it. Reading an archive gives a run: its captures sorted by URL key and time. Runs are dealt to
tasks by key range, and a task merges the pieces of runs that it gets with a tournament of losers,
so all captures of an address end up side by side, oldest first, in one global order.
"""

from __future__ import annotations

import hashlib
import io
import re
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogwatch.llm.store import create_file, new_folder, open_file, stored

LEAST_SHARED_BYTES = 100
ARCHIVE_BYTES = 256 << 20
READ_BYTES = 1 << 20
END = b"\r\n"

CAPTURES = ("url_key string, captured_at long, page_id long, payload_bytes long, payload_digest string, "
            "record_type string, refers_to long, archive string, offset long")
ORDER = ("url_key", "captured_at", "page_id")


def url_key(url: str) -> Column:
    """Sort key that brings the pages of a host and its subdomains together: com,example,www/path."""
    parts = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^(?:[^:/?#]*://)?([^/?#]*)(.*)$", 1)
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^(?:[^:/?#]*://)?([^/?#]*)(.*)$", 2)
    return F.concat(F.array_join(F.reverse(F.split(F.lower(parts), r"\.")), ","), rest)


def shared_payloads(pages: DataFrame) -> DataFrame:
    """(page_id, digest, refers_to) for pages whose payload a page of lesser id has too."""
    large = pages.where(F.octet_length("payload") >= LEAST_SHARED_BYTES).select("page_id", "digest")
    first = large.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    return large.join(first, "digest").where("page_id > refers_to").select(
        "page_id", "digest", "refers_to").distinct()


def header(fields: list[tuple[str, object]]) -> bytes:
    return b"".join(f"{name}: {value}\r\n".encode() for name, value in fields)


def record(page_id: int | None, url: str | None, captured_at: int, payload: bytes, digest: str,
           refers_to: int | None) -> bytes:
    """One record. Its block is an HTTP response; a revisit's block has the headers only."""
    kind = "response" if refers_to is None else "revisit"
    block = b"HTTP/1.1 200 OK\r\n" + header([
        ("Content-Type", "text/html; charset=utf-8"), ("Content-Length", len(payload))]) + END
    if refers_to is None:
        block += payload
    fields = [("WARC-Type", kind), ("WARC-Record-ID", f"<urn:page:{'' if page_id is None else page_id}>"),
              ("WARC-Date", datetime.fromtimestamp(captured_at, UTC).strftime("%Y-%m-%dT%H:%M:%SZ")),
              ("WARC-Target-URI", re.sub(r"[\r\n]", "", url or "")), ("WARC-Payload-Digest", f"sha256:{digest}")]
    if refers_to is not None:
        fields += [("WARC-Refers-To", f"<urn:page:{refers_to}>"), (
            "WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    fields += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", len(block))]
    return b"WARC/1.1\r\n" + header(fields) + END + block + END + END


def write_archives(pages: DataFrame, captured_at: Column) -> DataFrame:
    """Write every page as a record; returns the paths of the archives, a row each.

    pages: page_id, url and html. captured_at: seconds since 1970.
    """
    folder = new_folder(pages.sparkSession, "archives")
    whole = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"),
                         captured_at.cast("long").alias("captured_at")).withColumn("digest", F.sha2("payload", 256))
    shared = stored(shared_payloads(whole), "shared-payloads")
    marked = whole.join(shared, ["page_id", "digest"], "left").select(
        "page_id", "url", "captured_at", "payload", "digest", "refers_to")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths, stream, size = [], None, 0
        for batch in batches:
            for row in zip(*(batch.column(i) for i in range(6))):
                if stream is None or size > ARCHIVE_BYTES:
                    if stream:
                        stream.close()
                    path, stream = create_file(folder, ".warc.gz")
                    paths, size = [*paths, path], 0
                squeeze = zlib.compressobj(1, zlib.DEFLATED, 31)
                data = squeeze.compress(record(*(x.as_py() for x in row))) + squeeze.flush()
                stream.write(data)
                size += len(data)
        if stream:
            stream.close()
        yield pa.RecordBatch.from_arrays([pa.array(paths, pa.string())], ["archive"])

    return stored(marked.mapInArrow(run, "archive string"), "archive-list")


class RecordReader:
    """Reads an archive's records in turn, a megabyte of compressed data at a time."""

    def __init__(self, stream):
        self.stream, self.data, self.offset = stream, b"", 0

    def member(self) -> bytes | None:
        """The next record's bytes; `offset` is where it began."""
        self.data = self.data or self.stream.read(READ_BYTES)
        if not self.data:
            return None
        inflate, out = zlib.decompressobj(31), io.BytesIO()
        while not inflate.eof:
            if not self.data:
                raise EOFError("an archive ends within a record")
            out.write(inflate.decompress(self.data))
            self.consumed = len(self.data) - len(inflate.unused_data)
            self.offset += self.consumed
            self.data = inflate.unused_data or (b"" if inflate.eof else self.stream.read(READ_BYTES))
        return out.getvalue()


def fields_of(lines: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in lines.decode().split("\r\n")[1:])


def capture(data: bytes) -> dict:
    """What the index holds of a record; a stored payload is checked against its digest."""
    head, _, rest = data.partition(END + END)
    about = fields_of(head)
    block = rest[:int(about["Content-Length"])]
    response, _, payload = block.partition(END + END)
    digest, size = about["WARC-Payload-Digest"].removeprefix("sha256:"), int(fields_of(response)["Content-Length"])
    if about["WARC-Type"] == "response" and (
            len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"damaged record {about['WARC-Record-ID']}")

    def page(name: str) -> int | None:
        number = about.get(name, "")[len("<urn:page:"):-1]
        return int(number) if number else None

    return {"url": about["WARC-Target-URI"], "captured_at": int(datetime.fromisoformat(about["WARC-Date"]).timestamp()),
            "page_id": page("WARC-Record-ID"), "payload_bytes": size, "payload_digest": digest,
            "record_type": about["WARC-Type"], "refers_to": page("WARC-Refers-To")}


def read_archives(archives: DataFrame) -> DataFrame:
    """A capture for every record of the listed archives, those of each archive in index order."""
    found = ("url string, captured_at long, page_id long, payload_bytes long, payload_digest string, "
             "record_type string, refers_to long, archive string, offset long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                reader, rows, start = RecordReader(open_file(path)), [], 0
                while (data := reader.member()) is not None:
                    rows.append(capture(data) | {"archive": path, "offset": start})
                    start = reader.offset
                    if len(rows) == 5000:
                        yield pa.RecordBatch.from_pylist(rows, KINDS)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, KINDS)

    return (archives.repartition(archives.sparkSession.sparkContext.defaultParallelism * 4).mapInArrow(run, found)
            .withColumn("url_key", url_key("url")).select(*(c.split()[0] for c in CAPTURES.split(", ")))
            .sortWithinPartitions(*ORDER))


KINDS = pa.schema([("url", pa.string()), ("captured_at", pa.int64()), ("page_id", pa.int64()),
                   ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()),
                   ("refers_to", pa.int64()), ("archive", pa.string()), ("offset", pa.int64())])


def merged(runs: list[Iterator[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs of (key, value) with a tree of losers.

    Each inner node holds the run that lost there, so replacing the winner takes one comparison for
    each level between its leaf and the root.
    """
    count = len(runs)
    heads = [next(run, None) for run in runs]

    def beats(a: int, b: int) -> bool:
        if heads[a] is None or heads[b] is None:
            return heads[b] is None and (heads[a] is not None or a < b)
        return (heads[a][0], a) < (heads[b][0], b)

    losers, winners = [0] * count, [0] * count + list(range(count))
    for node in range(count - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if beats(a, b) else (b, a)
    best = winners[1] if count > 1 else 0
    while count and heads[best] is not None:
        yield heads[best]
        heads[best] = next(runs[best], None)
        node = (best + count) // 2
        while node:
            if beats(losers[node], best):
                losers[node], best = best, losers[node]
            node //= 2


def capture_histories(runs: DataFrame) -> DataFrame:
    """All captures in one global order by URL key, time and page.

    runs: a stored table of captures whose files are sorted, in the columns of CAPTURES. A task
    receives the pieces of all runs for its key range. A new run begins wherever the key falls, so
    the result doesn't depend on how pieces were cut or in which order they came.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = list(batches)
        if not tables:
            return
        table = pa.Table.from_batches(tables).combine_chunks()
        # Null page ids come first, as in the sort.
        keys = [(u, t, p is not None, p or 0) for u, t, p in zip(*(table.column(c).to_pylist() for c in ORDER))]
        starts = [0, *(i for i in range(1, len(keys)) if keys[i] < keys[i - 1]), len(keys)]
        pieces = [zip(keys[a:b], range(a, b)) for a, b in zip(starts, starts[1:])]
        yield from table.take(pa.array([i for _, i in merged(pieces)], pa.int64())).to_batches(5000)

    return runs.repartitionByRange(*ORDER).mapInArrow(run, CAPTURES)


def archive_pages(pages: DataFrame, captured_at: Column | None = None) -> DataFrame:
    """Write all pages to archives, read them back and return their capture histories.

    pages: page_id (long), url and html; other columns are ignored. captured_at: time of capture in
    seconds since 1970; without one, page ids stand for the order in time. Of pages with equal
    payloads of at least 100 bytes, the one with the least id is the response and the others
    revisit it; rows that repeat that id are responses too. A null html is an empty payload, a null
    url an empty address. A row with a null page_id is always a response. Returns the columns of
    CAPTURES, among them page_id, payload_bytes, payload_digest (SHA-256 of the whole payload),
    record_type and refers_to, for every row.
    """
    if captured_at is None:
        captured_at = F.pmod(F.coalesce("page_id", F.lit(0)), F.lit(1 << 31))
    runs = stored(read_archives(write_archives(pages, captured_at)), "capture-runs")
    return capture_histories(runs)


def archived_payloads(pages: DataFrame) -> DataFrame:
    """Per page, its payload's size and digest and how its archive holds it."""
    return archive_pages(pages).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at")
