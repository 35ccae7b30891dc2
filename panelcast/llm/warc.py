"""Web archives: WARC files with deduplicated payloads, and their capture index.

Archives are written and read by Spark's text source. The separator between
its rows is the blank line that ends a WARC record, so what it writes is a WARC
file, committed atomically on any store that Spark can write to.

Each archive gives a run of index rows in order of URL key and capture time.
The runs are cut at the same keys into ranges of about equal size, and in each
range a loser tree merges the parts of all runs. The ranges follow each other
in order, which makes the whole index one ordered history of captures.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from datetime import datetime
from typing import Any
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.session import scratch_path
from panelcast.sources.tables import read_parquet, table_path

END = "\r\n\r\n"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURES = ("url_key string, captured_at string, record_id long, url string, record_type string, refers_to long, "
            "payload_bytes long, payload_digest string, run long")
#: Index rows that one task merges.
ROWS_PER_RANGE = 200_000


def write_archives(pages: DataFrame, folder: str, id_col: str, url_col: str, payload_col: str,
                   captured_at: Column, least_bytes: int = 1000) -> None:
    """Write a record per page to compressed WARC files in ``folder``.

    Of pages with equal payloads of ``least_bytes`` or more, the one with the
    largest id keeps the payload in a response record; the others become
    revisit records that refer to it. A null payload is empty. A null URL is
    replaced by the record's own URN, white space and control characters in a
    URL are percent-encoded. Ids must be present and different."""
    payload = F.coalesce(F.col(payload_col).cast("string"), F.lit(""))
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"),
                        payload.alias("payload"), captured_at.alias("at")).withColumns(
        {"digest": F.sha1("payload"), "bytes": F.octet_length("payload")})
    kept = (rows.filter(F.col("bytes") >= least_bytes).groupBy("digest")
            .agg(F.max("id").alias("original"), F.count("*").alias("n")).filter("n > 1").drop("n"))
    # Only the few repeated digests need their pages; the others pass by.
    rows = rows.join(kept, "digest", "left")
    revisit = F.coalesce(F.col("original") != F.col("id"), F.lit(False))
    urn = lambda c: F.concat(F.lit("<urn:page:"), F.col(c).cast("string"), F.lit(">"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    uri = F.coalesce(F.regexp_replace("url", r"[\x00-\x20\x7f]", "%20"), F.concat(F.lit("urn:page:"), F.col("id")))
    head = F.concat(F.lit(HTTP), F.col("bytes").cast("string"), F.lit(END))
    block = F.when(revisit, head).otherwise(F.concat(head, "payload"))
    record = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", urn("id")), line("WARC-Target-URI", uri),
        line("WARC-Date", F.date_format("at", "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(revisit, F.concat(line("WARC-Refers-To", urn("original")), line("WARC-Profile", F.lit(REVISIT)))).otherwise(""),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        F.lit("Content-Length: "), F.octet_length("block").cast("string"), F.lit(END), "block")
    rows.withColumn("block", block).select(record.alias("value")).write.option("lineSep", END).option(
        "compression", "gzip").text(folder)


def url_key(url: str) -> str:
    """A URL without its scheme, with the host's names in reverse order, so
    that the pages of a site and its subdomains sort together."""
    try:
        parts = urlsplit(url)
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:
        return url
    query = f"?{parts.query}" if parts.query else ""
    return f"{','.join(reversed(host.split('.')))}){parts.path or '/'}{query}"


def records(pieces: Iterator[str]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record, from the text between blank lines."""
    stream, at = bytearray(), 0
    end = END.encode()

    def more() -> bool:
        nonlocal at
        piece = next(pieces, None)
        if piece is None:
            return False
        if at > 1 << 20:
            del stream[:at]
            at = 0
        stream.extend(piece.encode())
        stream.extend(end)
        return True

    while True:
        while stream[at: at + 5] != b"WARC/":
            if len(stream) - at >= 5 or not more():
                if len(stream) - at < 5:
                    return
                if stream[at: at + 1] not in b"\r\n":
                    raise ValueError("no WARC record where one should begin")
                at += 1
        while (stop := stream.find(end, at)) < 0:
            if not more():
                raise ValueError("a WARC record ends within its headers")
        headers = dict(h.split(": ", 1) for h in stream[at:stop].decode().split("\r\n")[1:])
        begin, length = stop + len(end), int(headers["Content-Length"])
        kept = begin - at
        while len(stream) - at < kept + length:
            if not more():
                raise ValueError("a WARC record is shorter than its headers say")
        yield headers, bytes(stream[at + kept: at + kept + length])
        at += kept + length


def _capture(headers: dict[str, str], block: bytes, run: int) -> dict:
    head, _, payload = block.partition(END.encode())
    number = lambda urn: int(urn.removeprefix("<urn:page:").removesuffix(">"))
    digest, revisit = headers["WARC-Payload-Digest"].removeprefix("sha1:"), headers["WARC-Type"] == "revisit"
    if not revisit and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"the payload of {headers['WARC-Record-ID']} is damaged")
    return {"url_key": url_key(headers["WARC-Target-URI"]), "captured_at": headers["WARC-Date"],
            "record_id": number(headers["WARC-Record-ID"]), "url": headers["WARC-Target-URI"],
            "record_type": headers["WARC-Type"], "refers_to": number(headers["WARC-Refers-To"]) if revisit else None,
            "payload_bytes": int(head.rsplit(b": ", 1)[1]), "payload_digest": digest, "run": run}


def _order(row: dict) -> tuple:
    return row["url_key"], row["captured_at"], row["record_id"]


def _batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    part = []
    for row in rows:
        part.append(row)
        if len(part) == 5000:
            yield pa.RecordBatch.from_pylist(part, schema)
            part = []
    yield pa.RecordBatch.from_pylist(part, schema)


_SCHEMA = pa.schema([(name, pa.string() if kind == "string" else pa.int64())
                     for name, kind in (c.split() for c in CAPTURES.split(", "))])


def capture_runs(spark: SparkSession, folder: str) -> DataFrame:
    """A locally sorted run of index rows for the archives that a task reads."""

    def read(batches: Iterator[pa.RecordBatch]):
        run = TaskContext.get().partitionId()
        pieces = (p for b in batches for p in b["value"].to_pylist())
        yield from _batches(iter(sorted((_capture(h, b, run) for h, b in records(pieces)), key=_order)), _SCHEMA)

    archives = spark.read.schema("value string").option("lineSep", END).text(folder)
    return archives.mapInArrow(read, CAPTURES)


class LoserTree:
    """Merges k sorted runs with one comparison per level for each row.

    Leaves are the runs' next rows. Each inner node remembers the run that lost
    there; the overall winner stands at the root. When the winner's run moves
    on, only the matches on its way to the root are played again."""

    def __init__(self, runs: list[Iterator[Any]], key):
        self.runs, self.key = runs, key
        self.rows: list[Any] = [next(r, None) for r in runs]
        self.keys = [None if r is None else key(r) for r in self.rows]
        self.losers = [-1] * len(runs)
        for run in range(len(runs)):
            self._play(run)

    def _beats(self, a: int, b: int) -> bool:
        return self.keys[b] is None or (self.keys[a] is not None and self.keys[a] <= self.keys[b])

    def _play(self, winner: int) -> None:
        node = (winner + len(self.runs)) // 2
        while node:
            if self.losers[node] < 0:
                self.losers[node] = winner
                return
            if self._beats(self.losers[node], winner):
                self.losers[node], winner = winner, self.losers[node]
            node //= 2
        self.losers[0] = winner

    def __iter__(self):
        while self.runs and self.rows[winner := self.losers[0]] is not None:
            yield self.rows[winner]
            row = next(self.runs[winner], None)
            self.rows[winner], self.keys[winner] = row, None if row is None else self.key(row)
            self._play(winner)


def merge_runs(runs: DataFrame) -> DataFrame:
    """The captures of all runs in one order: URL key, time, record id.

    The order also holds from one partition to the next. Captures of one busy
    URL spread over as many ranges as they need."""

    def merge(batches: Iterator[pa.RecordBatch]):
        parts: dict[int, list[dict]] = {}
        for batch in batches:
            for row in batch.to_pylist():
                parts.setdefault(row["run"], []).append(row)
        yield from _batches(iter(LoserTree([iter(p) for p in parts.values()], _order)), _SCHEMA)

    ranges = runs.count() // ROWS_PER_RANGE + runs.sparkSession.sparkContext.defaultParallelism
    order = ["url_key", "captured_at", "record_id"]
    # A shuffle may deliver a run's rows in pieces; this puts each run's part in order again.
    return runs.repartitionByRange(ranges, *order).sortWithinPartitions("run", *order).mapInArrow(merge, CAPTURES)


def capture_history(spark: SparkSession, folder: str) -> DataFrame:
    """The ordered capture index of all archives in a folder."""
    stored = scratch_path(spark, "capture-runs")
    capture_runs(spark, folder).write.parquet(stored)
    return merge_runs(spark.read.schema(CAPTURES).parquet(stored))


def archived_pages(spark: SparkSession, data_dir: str, crawled_at: datetime = datetime(2024, 6, 1)) -> DataFrame:
    """Archive the pages table and list what the archives hold."""
    folder = scratch_path(spark, "archives")
    pages = read_parquet(spark, table_path(data_dir, "pages"))
    write_archives(pages, folder, "page_id", "url", "html", F.lit(crawled_at))
    return capture_history(spark, folder).select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key")
