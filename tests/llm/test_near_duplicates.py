import random

import numpy as np
import pyarrow as pa
from panelcast.llm import wordhash
from panelcast.llm.components import connected_components
from panelcast.llm.near_duplicates import _common_counts, near_duplicates

SCHEMA = "doc_id long, text string, component_id string, bucket int"


def brute_force(rows, shingle, percent):
    """Components by comparing every two documents."""
    sets, component = {}, {}
    for doc_id, text in rows:
        words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        sets[doc_id] = {tuple(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))} if words else set()
        component[doc_id] = doc_id
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
                    least = min(component[a], component[b])
                    changed |= component[a] != component[b]
                    component[a] = component[b] = least
    return {d: (len(sets[d]), component[d]) for d in sets}


def test_groups_equal_brute_force(spark):
    draw = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    rows = [(0, None), (1, ""), (2, " \n\t"), (3, "One two"), (4, "one TWO"), (5, "one"), (6, "ÉTÉ a"), (7, "été a")]
    for family in range(8):
        base = draw.choices(words, k=60)
        for _ in range(14):
            copy = list(base)
            for _ in range(draw.choice([0, 0, 1, 2, 3, 6])):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            rows.append((len(rows) + 10 * family, " ".join(copy)))
    rows.append((5000, "long " + " ".join(draw.choices(words, k=30000))))
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    got = {r.doc_id: r for r in near_duplicates(docs, shingle=5).collect()}
    want = brute_force(rows, 5, 80)
    assert {d: (r.n_shingles, r.component_id) for d, r in got.items()} == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in got.values())


def test_repeated_rows_missing_ids_and_empty_table(spark):
    rows = [(1, "a b c d e f", None, None)] * 2 + [(None, "a b c d e f", None, None), (2, "A b c d e f", None, None)]
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in got) == [
        (0, 0, True), (1, 1, True), (1, 1, True), (2, 1, False)]
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7), (None, 3), (5, 4)]
    got = connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    assert {r.node: r.component for r in got} == {i: 0 for i in range(21)} | {i: 100 for i in range(100, 130)}
    assert len(got) == 51


def test_common_counts_and_word_hashes():
    draw = np.random.default_rng(1)
    sets = [np.unique(draw.integers(0, 9000, n).astype(np.uint64)) for n in (1, 50, 3000, 6000)]
    common = _common_counts(sets)
    assert all(common[i, j] == len(np.intersect1d(sets[i], sets[j])) for i in range(4) for j in range(4) if i != j)
    texts = pa.array(["Ab  ab\tAB  x", None, "", "ab-ab é1"])
    spaced = wordhash.hash_words(texts, wordhash.NON_SPACE)
    assert list(spaced.first) == [0, 4, 4, 4, 6]
    assert len(set(spaced.hashes[:3])) == 1 and spaced.hashes[3] not in spaced.hashes[:3]
    assert list(spaced.start[:4] - spaced.origin[0]) == [0, 4, 7, 11]
    assert len(wordhash.hash_words(texts, wordhash.ALPHANUMERIC).hashes) == 7


def test_long_words_with_a_regular_pattern_differ():
    """A word of a and b after the parity of binary digits, and the same with a and b swapped."""
    one = "".join("ab"[i.bit_count() % 2] for i in range(4096))
    other = one.translate(str.maketrans("ab", "ba"))
    for size in (64, 128, 256, 1024, 4096):
        found = wordhash.hash_words(pa.array([one[:size], other[:size], one[:size].upper()]), wordhash.NON_SPACE)
        assert found.hashes[0] == found.hashes[2] != found.hashes[1]


def test_spelled_words_are_lower_case_with_one_space():
    text, at = wordhash.hash_words(pa.array(["  Ab \t cÉ", None, "x"]), wordhash.NON_SPACE).spelled()
    assert text.tobytes().decode() == "ab cÉ x " and list(at) == [0, 3, 7, 9]
