"""The stages from documents to ids, on texts made up for the test."""

import random

import corpus_pipeline
from panelcast.llm import byte_bpe


def test_each_stage_drops_what_it_should(spark, tmp_dir):
    draw = random.Random(4)
    text = lambda n: " ".join(f"word{draw.randrange(5000)}" for _ in range(n))
    rude = lambda: " ".join(draw.choice(["vilecur", "scumrat"]) if i % 4 == 0 else w for i, w in enumerate(text(40).split()))
    item, passage = text(20), text(70)
    texts = {i: text(60) for i in range(60)} | {100 + i: rude() for i in range(60)}
    texts |= {200: texts[1], 201: texts[2] + " more", 202: f"{text(30)} {item} {text(30)}",
              203: f"{text(80)} {passage} {text(10)}", 204: f"{text(80)} {passage}", 205: None, 206: ""}
    rows = [(i, t, len(t or ""), "kept as it is") for i, t in texts.items()]
    # A column of the input may bear the name of something that a stage computes.
    spark.createDataFrame(rows, "doc_id long, text string, n_chars long, toxicity string").write.parquet(f"{tmp_dir}/documents.parquet")
    labels = [(i, int(i >= 100)) for i in texts if i < 200]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_dir}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_dir}/benchmark.parquet")
    got = {r.doc_id: r.ids for r in corpus_pipeline.run(spark, tmp_dir).collect()}
    # Of documents without words none is a copy of another.
    assert got.keys() == {*range(60), 203, 204, 205, 206}
    bpe = byte_bpe.load(byte_bpe.default_tokenizer())
    ids = lambda text: bpe.encode([text])[0].tolist()
    assert got[7] == ids(texts[7]) and got[205] == []
    # The smaller document keeps the passage.
    assert got[203] == ids(texts[203]) and got[204] == ids(" ".join(texts[204].split()[:80]) + " ")
