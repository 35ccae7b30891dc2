import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from panelcast.llm.packing import pieces, place, plan, sequences
from tokenizers import Tokenizer


@pytest.fixture(scope="module")
def path():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def unpack(found, histogram, capacity):
    """Check that a plan places every document once and return its sequences' fillings."""
    lengths = np.repeat(sorted(histogram), [histogram[n] for n in sorted(histogram)])
    number = np.arange(len(lengths))
    run = np.searchsorted(found.first, number, "right") - 1
    i = number - found.first[run]
    spans = defaultdict(list)
    for s, offset, length in zip(found.sequence[run] + i // found.times[run], found.offset[run] + i % found.times[run] * lengths, lengths):
        spans[int(s)].append((int(offset), int(length)))
    for parts in spans.values():
        parts.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(parts, [*parts[1:], (sum(parts[-1]), 0)]))
        assert parts[0][0] == 0 and sum(parts[-1]) <= capacity
    assert sorted(spans) == list(range(found.n_sequences))


def fewest(items, capacity):
    """The least number of sequences, by trying all ways."""
    best = len(items)

    def add(i, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(items):
            best = len(rooms)
            return
        for room in {r for r in rooms if r >= items[i]}:
            rest = list(rooms)
            rest.remove(room)
            add(i + 1, [*rest, room - items[i]])
        add(i + 1, [*rooms, capacity - items[i]])

    add(0, [])
    return best


def test_small_plans_are_close_to_the_best():
    draw, more = random.Random(2), 0
    for _ in range(40):
        items = sorted((draw.randint(1, 20) for _ in range(9)), reverse=True)
        found = plan(Counter(items), 20)
        unpack(found, Counter(items), 20)
        extra = found.n_sequences - fewest(items, 20)
        assert extra <= 1
        more += extra
    assert more <= 6


@pytest.mark.parametrize("draw", ["even", "long", "equal", "thirds"])
def test_large_plans_waste_little(draw):
    rng = np.random.default_rng(4)
    lengths = {"even": rng.integers(1, 1025, 30_000), "long": np.minimum(1024, 1 + rng.geometric(0.003, 30_000)),
               "equal": np.full(30_000, 512), "thirds": np.array([341, 342, 341] * 10_000)}[draw]
    histogram = Counter(lengths.tolist())
    found = plan(histogram, 1024)
    unpack(found, histogram, 1024)
    assert found.n_sequences <= 1.01 * lengths.sum() / 1024 + 2
    assert plan({}, 1024).n_sequences == 0


def test_packed_ids_equal_the_library(spark, path):
    library = Tokenizer.from_file(path)
    odd = [None, "", "The cat, it's\n\n  HERE\t9 x", "É́ é ß\x85a 中文字", "<|endoftext|> a<|endoftext|>", "x" * 20_000, "a b " * 3000, " \n" * 500]
    rows = [(i if i % 9 else None, odd[i % len(odd)] if i % 3 else f"text {i} " * (i % 40), "x", 1) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, offset string, length int")
    placed = place(pieces(docs, path, 64, 2), 64)
    got = defaultdict(list)
    for r in placed.collect():
        assert r.length * 4 == len(r.ids) and (r.length == 64 or r.piece == 0)
        got[r.doc_id].append((r.piece, r.start, r.ids))
    ids = {key: np.array(library.encode(text or "", add_special_tokens=False).ids + [2], "<u4").tobytes() for key, text, *_ in rows if key is not None}
    for key, want in ids.items():
        parts = sorted(got[key])
        assert b"".join(p[2] for p in parts) == want
        assert [p[1] for p in parts] == [sum(len(q[2]) // 4 for q in parts[:i]) for i in range(len(parts))]
    whole = {r.sequence_id: r.ids for r in sequences(placed).collect()}
    assert all(whole[r.sequence_id][4 * r.offset: 4 * (r.offset + r.length)] == r.ids for r in placed.collect())
    assert sum(map(len, whole.values())) == 4 * sum(r.length for r in placed.collect())
    assert place(pieces(docs.limit(0), path, 64, 2), 64).collect() == []
