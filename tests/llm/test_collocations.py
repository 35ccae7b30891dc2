import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from panelcast.llm import collocations as module
from panelcast.llm.collocations import collocations

SCHEMA = "text string, lang string, phrase string, n int"


def brute_force(rows, longest, least, share, top):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lower = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for n in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        able = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        rows = []
        for p, a in able.items():
            if any(100 * b >= share * a and len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in able.items()):
                continue
            score, _, l, r = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i + 1, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:top])]
    return sorted(out)


@pytest.mark.parametrize("sample", [1, 16, 10**6])
def test_phrases_equal_brute_force(spark, monkeypatch, sample):
    """Whatever the sample holds: every document, some or none."""
    monkeypatch.setattr(module, "SAMPLE", sample)
    draw = random.Random(8)
    words = [f"w{i}" for i in range(25)] + ["É", "é", "a-b"]
    rows = []
    for i in range(250):
        text = "".join(draw.choice(words).upper() + draw.choice([" ", " ", "  ", "\t", ", ", ".", "\n"]) for _ in range(draw.choice([1, 10, 60])))
        rows.append((text + draw.choice(["", "New York City ", "york\tcity, new york", "new york city. hall"]), draw.choice(["en", "en", "de", None])))
    rows += [(None, "en"), ("", None), ("!?", "fr"), ("on and on " * 20_000, "de")]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    for longest, least, share, top in ((3, 5, 50, 40), (4, 3, 80, 1000)):
        got = collocations(docs, longest, least, share, top)
        assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
        assert sorted(map(tuple, got.collect())) == brute_force(rows, longest, least, share, top)


def test_empty_table_and_products_beyond_64_bits(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).collect() == []
    many = 3_000_000_000_001
    counts = spark.createDataFrame([("en", 1, "a", many), ("en", 1, "b", many + 5), ("en", 2, "a b", many - 7)],
                                   "lang string, length int, phrase string, n long")
    row = module.weakest_cuts(counts, 2).first()
    assert row["score"] == 10**6 * (many - 7) ** 2 // (many * (many + 5))


def test_phrases_with_a_rare_word_are_not_spelled(spark):
    """Even if their own bit is set, as it is by chance when the table fills up."""
    _, keys, _, _ = next(module.phrases(pa.record_batch({"text": ["rare"], "lang_hash": [7]}), 1))
    bit = int(keys[0]) >> (64 - module.TABLE_BITS)
    table = np.full(1 << (module.TABLE_BITS - 3), 255, np.uint8)
    table[bit >> 3] ^= 1 << (bit & 7)
    texts = spark.createDataFrame([("rare thing again", "en", 7), ("", "en", 7)], "text string, lang string, lang_hash long")
    rows = module.spell_phrases(texts, 3, module.Proposed(table)).filter("length > 0").collect()
    assert {r["phrase"] for r in rows} == {"thing", "again", "thing again"}


def test_phrases_are_scored_once(spark, capsys):
    """Joined with the counts of two parts, with longer phrases and with the totals."""
    collocations(spark.createDataFrame([("a b c " * 20, "en", "x", 1)], SCHEMA)).explain()
    assert len(re.findall(r"Join \[", capsys.readouterr().out)) == 4
