import hashlib
import heapq
import random

from panelcast.llm.warc import LoserTree, archived_pages, capture_history, url_key, write_archives
from panelcast.session import scratch_path
from pyspark.sql import functions as F

SCHEMA = "page_id long, url string, html string, at timestamp, digest string, id int"


def test_loser_tree_equals_a_plain_merge():
    draw = random.Random(1)
    for k in range(9):
        runs = [sorted(draw.choices(range(50), k=draw.randrange(12))) for _ in range(k)]
        assert list(LoserTree([iter(r) for r in runs], lambda x: x)) == list(heapq.merge(*runs))


def test_archives_round_trip(spark):
    draw = random.Random(2)
    end = "\r\n\r\n"
    bodies = [None, "", "é" * 499, "é" * 500, end * 300, "a" + end, "x\r\n" * 400, "\r\n" + "WARC/1.1\r\n" * 200, "y" * 3_000_000]
    rows = [(i, draw.choice(["http://b.org/1", "https://www.b.org/1", "http://x.b.org/ é?q=1\n2", None, "http://[bad"]),
             draw.choice(bodies), draw.choice([None, "2020-01-01", "2021-05-05"]), "d", 1) for i in range(120)]
    pages = spark.createDataFrame([(*r[:3], None, *r[4:]) for r in rows], SCHEMA).withColumn(
        "at", F.when(F.col("page_id") % 2 == 0, F.lit("2020-01-01 00:00:01")).otherwise(F.lit("2021-05-05")).cast("timestamp"))
    folder = scratch_path(spark, "test-archives")
    write_archives(pages, folder, "page_id", "url", "html", F.col("at"))
    got = capture_history(spark, folder).collect()
    keys = [(r.url_key, r.captured_at, r.record_id) for r in got]
    assert keys == sorted(keys) and len(got) == 120
    last = {body: i for i, _, body, *_ in rows}
    for r in got:
        body = rows[r.record_id][2]
        data = (body or "").encode()
        revisit = len(data) >= 1000 and last[body] != r.record_id
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", last[body]) if revisit else ("response", None))


def test_url_keys_and_empty_table(spark):
    assert url_key("https://www.Example.com/a?b=1#c") == "com,example)/a?b=1"
    assert url_key("http://m.example.com") == "com,example,m)/"
    folder = scratch_path(spark, "test-archives")
    write_archives(spark.createDataFrame([], SCHEMA), folder, "page_id", "url", "html", F.col("at"))
    assert capture_history(spark, folder).collect() == []


def test_whole_pages_table(spark, sf001):
    got = archived_pages(spark, sf001)
    assert got.count() == spark.read.parquet(f"{sf001}/pages.parquet").count()
