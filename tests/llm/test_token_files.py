import os
import zlib

import numpy as np
import pytest
from panelcast.llm.token_files import MARK, WordTokenizer, build_hash, fetch, find, read_back, write_shards
from panelcast.session import scratch_path
from tokenizers import Tokenizer


@pytest.fixture(scope="module")
def path():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("n", [1, 2, 7, 5000])
def test_hash_is_minimal_and_perfect(n):
    hashes = np.random.default_rng(n).integers(0, 2**63, n).astype(np.uint64)
    assert sorted(find(hashes, build_hash(hashes), n)) == list(range(n))


def test_files_hold_what_the_library_gives(spark, path):
    library = Tokenizer.from_file(path)
    odd = ["", "The cat, it's\n\nHERE\t9 x", "É́ é  ß\x85a\x1cb", "<|endoftext|> a<|startoftext|>b", "x" * 5000, "a b " * 20_000]
    rows = [(i * 7 % 1009, odd[i % len(odd)] + f" {i}" * (i % 5), "x") for i in range(400)] + [(2000, None, None)]
    shards = write_shards(spark.createDataFrame(rows, "doc_id int, text string, shard string"),
                          scratch_path(spark, "test-token-files"), path, 1, text_bytes=50_000)
    start, want = 0, []
    for key, text, _ in sorted(rows):
        ids = library.encode(text or "", add_special_tokens=False).ids + [1]
        want.append((key, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, read_back(shards).collect())) == want
    assert shards.count() > 5
    got = {r.id: r.ids for r in fetch(shards, [7, 14, 2000, 5, 99_999]).collect()}
    some = {k: library.encode(t or "", add_special_tokens=False).ids + [1] for k, t, _ in rows}
    assert got == {k: some[k] for k in (7, 14, 2000, 5) if k in some}


def test_repeated_and_missing_ids_and_empty_table(spark, path):
    docs = spark.createDataFrame([(5, "b"), (5, "a a"), (5, "a a"), (None, "c"), (-3, None)], "doc_id long, text string")
    shards = write_shards(docs, scratch_path(spark, "test-token-files"), path, 1)
    got = sorted((r.start, r.id, r.n_tokens) for r in read_back(shards).collect())
    assert got == [(0, None, 2), (2, -3, 1), (3, 5, 3), (6, 5, 3), (9, 5, 2)]
    empty = write_shards(docs.limit(0), scratch_path(spark, "test-token-files"), path, 1)
    assert read_back(empty).collect() == []


def test_words_encoded_together_have_their_own_ids(path):
    with open(path, encoding="utf-8") as file:
        tokenizer = WordTokenizer(file.read())
    library, handed = tokenizer.library, []

    class Recorder:
        def encode_batch_fast(self, texts, **options):
            handed.extend(texts)
            return library.encode_batch_fast(texts, **options)

    def ids(text):
        return np.array(library.encode(text, add_special_tokens=False).ids + [1], "<u2").tobytes()

    tokenizer.library = Recorder()
    plain = " ".join(f"w{i}, ́x{i}\t'{i}'s" for i in range(500)) + " \x0b <|endoftext|>a"
    assert tokenizer.encode([plain, None], 1) == [ids(plain), ids("")]
    assert len(handed) < 100
    marked = f"a{MARK} {MARK} {MARK}{MARK}b c"
    assert tokenizer.encode([marked], 1) == [ids(marked)]
