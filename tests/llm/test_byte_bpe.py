import os
import random

import pytest
from panelcast.llm.byte_bpe import decode, encode, load
from tokenizers import Tokenizer


@pytest.fixture(scope="module")
def path():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def texts():
    draw = random.Random(2)
    # Made-up strings: odd white space, a control string in the text, long runs, any code points.
    odd = [None, "", " ", "a  b\n\n c \t", "it's WE'LL 123 45.6!!", "x<|endoftext|>y <|endoftext|>", "aaaaaaaaaaa" * 50,
           "été Größe 漢字  \x85\x1c᠎.", "ab" * 20_000, "the cat " * 30_000,
           "x " + "".join(draw.choices("etaoinshrdlu", k=400_000)) + " 漢字" * 3 + "漢字仮名" * 9_000, "=" * 5_001]
    some = [c for c in map(chr, range(0x3000)) if not "\ud800" <= c <= "\udfff"]
    odd += ["".join(draw.choices(some, k=60)) for _ in range(300)] + ["".join(draw.choices("the an\n'sre .", k=200)) for _ in range(200)]
    return odd + ["".join(a + b for a in some[i: i + 64] for b in " a") for i in range(0, len(some), 64)]


def test_ids_and_texts_equal_the_library(spark, path):
    bpe, library, rows = load(path), Tokenizer.from_file(path), list(enumerate(texts()))
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id int, text string, ids string")
    got = {r.doc_id: r for r in decode(encode(docs, bpe), bpe).collect()}
    assert len(got) == len(rows)
    for i, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[i].ids == ids, repr(text)[:80]
        assert got[i].text == library.decode(ids, skip_special_tokens=False)


def test_empty_table(spark, path):
    bpe = load(path)
    assert decode(encode(spark.createDataFrame([], "doc_id long, text string"), bpe), bpe).collect() == []
