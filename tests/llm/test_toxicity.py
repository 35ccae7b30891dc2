import random

import numpy as np
from panelcast.llm.toxicity import fit, held_out, score

# Made-up insults in made-up sentences.
INSULTS = ["grubhead", "mudbrain", "dullard", "stinkface"]


def sentences(draw, n, toxic):
    words = draw.choices([a + b for a in "bdfgklmnprst" for b in ("ale", "one", "irt", "und", "esh")], k=n)
    for _ in range(3 * toxic):
        words.insert(draw.randrange(n), draw.choice(INSULTS))
    return " ".join(words).capitalize() + "."


def test_held_out_accuracy_and_odd_rows(spark):
    draw = random.Random(4)
    rows = [(i, sentences(draw, draw.randrange(20, 120), i % 5 == 0), int(i % 5 == 0)) for i in range(900)]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows], "doc_id long, text string, toxicity string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(None, 1), (3, None)], "doc_id long, toxic int")
    model = fit(docs, labels.filter(~held_out("doc_id")))
    odd = [(-1, None, ""), (-2, "", ""), (-3, "ble " * 50_000, ""), (None, INSULTS[0] + " the " + INSULTS[1], "")]
    got = score(docs.union(spark.createDataFrame(odd, docs.schema)), model, ["doc_id"]).withColumn("new", held_out("doc_id")).collect()
    new = [r for r in got if r.new and r.doc_id >= 0]
    assert len(got) == 904 and len(new) > 150
    assert np.mean([(r.toxicity >= 0.3) == (r.doc_id % 5 == 0) for r in new]) > 0.97
    odd_scores = {r.doc_id: r.toxicity for r in got if r.doc_id is None or r.doc_id < 0}
    assert max(odd_scores[-1], odd_scores[-2], odd_scores[-3]) < 0.3 < odd_scores[None]


def test_no_labels_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "some words here")], "doc_id long, text string")
    model = fit(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert 0 <= score(docs, model, ["doc_id"]).first().toxicity <= 1
    assert score(docs.limit(0), model, ["doc_id"]).collect() == []
