import glob
import random
import re

import pyarrow.parquet as pq

from panelcast.llm import decontaminate
from panelcast.llm.decontaminate import contamination

DOCS, ITEMS = "doc_id long, text string, item_id string", "item_id long, text string, doc_id int"


def words(text):
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, window):
    out = []
    for doc_id, text, _ in docs:
        own, hit, found = words(text), set(), set()
        for item_id, item, _ in items:
            w = words(item)
            n = min(window, len(w))
            runs = {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if n and item_id is not None else set()
            for i in range(len(own) - n + 1):
                if n and tuple(own[i:i + n]) in runs:
                    hit.update(range(i, i + n))
                    found.add(str(item_id))
        out.append((doc_id, len(own), len(hit), sorted(found)))
    return sorted(out, key=str)


def test_matches_equal_brute_force(spark):
    draw = random.Random(3)
    text = lambda n, k=30: "".join(f"W{draw.randrange(k)}" + draw.choice([" ", ", ", "\n"]) for _ in range(n))
    items = [(1, text(25), 0), (2, text(12), 0), (3, "w1 w2", 0), (4, "", 0), (5, None, 0), (None, "w1", 0), (11, "été W3", 0)]
    items += [(6, items[0][1], 0), (7, "w5 " * 14, 0)]
    docs = [(1, None, ""), (2, "", ""), (3, "w1-W2", ""), (3, "w1-W2", ""), (None, "a w1 w2", ""), (4, "w5 " * 40, "")]
    docs += [(10 + i, text(40) + items[i % 2][1][draw.randrange(9):] + text(30), "") for i in range(30)]
    docs += [(90, text(5), ""), (91, items[1][1][: len(items[1][1]) // 2], ""), (92, text(50_000) + items[0][1], "")]
    got = contamination(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS)).collect()
    assert sorted(((r.doc_id, r.n_words, r.n_hit, r.item_ids) for r in got), key=str) == brute_force(docs, items, 10)
    assert all(0 <= s.start < s.end <= r.n_words for r in got for s in r.spans)


def test_proximity_and_empty_tables(spark):
    items = spark.createDataFrame([(1, "red fox jumps high", 0)], ITEMS)
    docs = spark.createDataFrame([(1, "a red quick fox jumps high", ""), (2, "red x x x fox jumps high", "")], DOCS)
    hits = lambda slop: {r.doc_id for r in contamination(docs, items, slop=slop).collect() if r.n_hit}
    assert hits(0) == set() and hits(1) == {1}
    assert [r.n_hit for r in contamination(docs, items.limit(0)).collect()] == [0, 0]
    assert contamination(docs.limit(0), items).collect() == []


def test_proximity_stays_within_a_document(spark):
    items = spark.createDataFrame([(1, "red fox jumps high", 0)], ITEMS)
    rows = [(1, "it is red", ""), (2, "fox jumps high", ""), (3, "fox red fox jumps x high", "")]
    docs = spark.createDataFrame(rows, DOCS).coalesce(1)
    assert {r.doc_id for r in contamination(docs, items, slop=1).collect() if r.n_hit} == {3}


def test_stored_segments_are_read_few_at_a_time(spark, tmp_dir, monkeypatch):
    monkeypatch.setattr(decontaminate, "scratch_path", lambda spark, name: f"{tmp_dir}/{name}")
    docs = spark.range(0, 6, 1, 1).selectExpr("id as doc_id", "array_join(transform(sequence(1, 500000), i -> hex(i * 7919L + id)), ' ') as text")
    items = spark.createDataFrame([(1, "no such words")], "item_id long, text string")
    assert contamination(docs, items).count() == 6
    stored = [pq.ParquetFile(f).metadata for f in glob.glob(f"{tmp_dir}/positional-index/*.parquet")]
    sizes = [m.row_group(i).total_byte_size for m in stored for i in range(m.num_row_groups)]
    assert sum(sizes) > 24 << 20 and max(sizes) < 16 << 20
