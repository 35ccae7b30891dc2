import hashlib
import math
import random
import re
import zlib

from panelcast.llm.resampling import Settings, resample, smallest_reaching

SCHEMA = "doc_id long, text string, rank string, score int"


def brute_force(docs, target, s):
    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
        runs = [" ".join(words[i:i + n]) for n in range(1, s.longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(r.encode()) % s.buckets for r in runs]

    def counts(texts):
        out = [0] * s.buckets
        for text in texts:
            for b in features(text)[1]:
                out[b] += 1
        return out

    source, wanted = counts(t for _, t in docs), counts(target)
    size, total = sum(source) + s.buckets, sum(wanted) + s.buckets
    gain = [math.floor(1000 * math.log((t + 1) * size / ((c + 1) * total))) for c, t in zip(source, wanted)]
    rows = {}
    for key, text in docs:
        n, found = features(text)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"{s.seed}:{key}".encode()).hexdigest()[:8], 16)
        rows[key] = [n, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))]
    able = sorted((-r[3], key) for key, r in rows.items() if r[0] >= s.min_words)
    rank = {key: i + 1 for i, (_, key) in enumerate(able[: len(able) * s.percent // 100])}
    return {key: (*r[1:], rank.get(key)) for key, r in rows.items()}


def test_draw_equals_brute_force(spark):
    draw = random.Random(3)
    words = [f"w{i}" for i in range(60)] + ["Été", "ÉTÉ", "don't", "a-b", "Ab"]
    docs = [(i * 13 % 997, " ".join(draw.choices(words, k=draw.choice([0, 3, 8, 25])))) for i in range(600)]
    docs += [(2000, None), (2001, ""), (-5, "w1 " * 50_000)]
    target = [" ".join(draw.choices(words[:10], k=30)) for _ in range(20)] + [None]
    for s in (Settings(min_words=5), Settings(longest=3, buckets=300, percent=37, min_words=0)):
        got = resample(spark.createDataFrame([(*d, "x", 1) for d in docs], SCHEMA),
                       spark.createDataFrame([(t,) for t in target], "text string"), s)
        assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
        assert {r[0]: tuple(r[1:]) for r in got.collect()} == brute_force(docs, target, s)


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b", "x", 1)] * 5 + [(None, "a b", "x", 1)], SCHEMA)
    s = Settings(percent=50, min_words=1)
    got = resample(docs, docs.limit(0), s).collect()
    assert sorted(r["rank"] or 0 for r in got) == [0, 0, 0, 0, 1, 2]
    assert [r["score"] for r in got if r.doc_id is None] == [None]
    assert resample(docs.limit(0), docs, s).collect() == []


def test_smallest_reaching_with_ties_and_wide_ranges(spark):
    values = [-2**62, -7, -7, -7, 0, 3, 3, 2**62]
    frame = spark.createDataFrame([(v,) for v in values], "v long")
    assert [smallest_reaching(frame, k) for k in range(1, 9)] == sorted(values)
