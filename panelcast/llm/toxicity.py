"""Toxic documents by compression distance.

Two zstandard dictionaries are made from labelled texts: one of strings that
tell toxic texts, one of strings that tell ordinary texts. Every text is
compressed window by window with both. A window that the toxic dictionary
makes shorter holds something that toxic texts say; a document's shortest
windows, and how many of them there are, give its score.

Both dictionaries end with the same marker, and every window begins with it.
Each window then pays for one match anyway, so a second match shows in its
length at once. Without the marker zstandard would store most short windows
uncompressed and their lengths would say nothing.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.sources.tables import read_parquet, table_path

WORD = regex.compile(r"[^\W_]+")
MARKER = b"\n0123456789-window-start-"
WINDOW, LEVEL, MIN_MATCH = 8, 3, 6
#: Strings per dictionary.
ENTRIES = 400
#: Scores from here on count as toxic.
THRESHOLD = 0.3


class WordUse:
    """In how many different places toxic and ordinary texts use each word.

    A word counts once for each different word before it, so copied texts and
    passages, however many, count once."""

    def __init__(self, texts: list[str], toxic: np.ndarray):
        self.texts, self.places = np.bincount(toxic, minlength=2), (Counter(), Counter())
        seen: set[int] = set()
        for text, mark in zip(texts, toxic.tolist()):
            words = WORD.findall(text.lower())
            for before, word in zip(["", *words], words):
                if len(word) >= 4 and (place := hash((before, word, mark))) not in seen:
                    seen.add(place)
                    self.places[mark][word] += 1

    def __add__(self, other: WordUse) -> WordUse:
        both = WordUse([], np.empty(0, int))
        both.texts = self.texts + other.texts
        both.places = tuple(a + b for a, b in zip(self.places, other.places))
        return both

    def telling(self, mark: int) -> list[str]:
        """Words that one kind of text uses far more often than the other, the
        most frequent last, where zstandard finds them cheapest."""
        own, other, total = self.places[mark], self.places[1 - mark], self.texts + 1
        least = max(4, 0.01 * total[mark])
        found = [w for w, n in own.items() if n >= least and n / total[mark] > 20 * (other[w] + 0.5) / total[1 - mark]]
        return sorted(found, key=lambda w: (own[w], w))[-ENTRIES:]

    def distance(self) -> Distance:
        return Distance(self.telling(0), self.telling(1))


@dataclass
class Distance:
    """Compressed lengths of a text's windows under two dictionaries."""

    ordinary: list[str]
    toxic: list[str]

    def __post_init__(self):
        settings = zstandard.ZstdCompressionParameters.from_level(
            LEVEL, source_size=256, dict_size=4096, min_match=MIN_MATCH, write_content_size=False, write_dict_id=False)
        self.compressors = [zstandard.ZstdCompressor(compression_params=settings, dict_data=zstandard.ZstdCompressionDict(
            f"         {' '.join(words)} ".encode() + MARKER, dict_type=zstandard.DICT_TYPE_RAWCONTENT))
            for words in (self.ordinary, self.toxic)]

    def __reduce__(self):
        return Distance, (self.ordinary, self.toxic)

    def savings(self, text: str) -> np.ndarray:
        """Bytes that the toxic dictionary saves over the other, by window."""
        words = WORD.findall(text.lower())
        ordinary, toxic = (c.compress for c in self.compressors)
        windows = (MARKER + f" {' '.join(words[i: i + WINDOW])} ".encode() for i in range(0, len(words), WINDOW))
        return np.array([len(ordinary(w)) - len(toxic(w)) for w in windows], np.int64)

    def features(self, text: str | None) -> list[float]:
        saved = np.sort(self.savings(text))[::-1] if text else np.empty(0, np.int64)
        top = np.clip(np.pad(saved[:2], (0, 2 - len(saved[:2]))), 0, 8)
        counts = [int((saved >= least).sum()) for least in (2, 4, 6)]
        return [1.0, *top.tolist(), *np.log1p(counts).tolist(), *(10 * n / (len(saved) + 5) for n in counts)]


def _fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1, steps: int = 30) -> np.ndarray:
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(x.shape[1])
        weights += np.linalg.solve(curve, x.T @ (y - p) - ridge * weights)
    return weights


@dataclass
class ToxicityModel:
    distance: Distance
    weights: np.ndarray

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.distance.features(text) @ self.weights, -30, 30))))


def train(texts: list[str], toxic: np.ndarray) -> ToxicityModel:
    """Make the dictionaries and calibrate the score as a probability.

    Each half of the texts is scored with dictionaries made from the other
    half, so calibration sees texts as new as later ones will be."""
    half = np.arange(len(texts)) % 2 == 0
    use = [WordUse([texts[i] for i in np.flatnonzero(fold)], toxic[fold].astype(int)) for fold in (half, ~half)]
    features = np.zeros((len(texts), 9))
    for fold, others in ((half, use[1]), (~half, use[0])):
        distance = others.distance()
        for i in np.flatnonzero(fold):
            features[i] = distance.features(texts[i])
    return ToxicityModel((use[0] + use[1]).distance(), _fit_logistic(features, toxic.astype(float)))


def fit(docs: DataFrame, labels: DataFrame, sample: int = 6_000) -> ToxicityModel:
    """Train on up to ``sample`` labelled documents, chosen by a hash of their
    id. ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); rows without either,
    and documents without text, are left out. The bound keeps the texts, which
    come to the driver, at some tens of megabytes."""
    chosen = (labels.select("doc_id", "toxic").dropna().orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    found = (docs.select("doc_id", F.col("text").cast("string").alias("text")).dropna()
             .join(F.broadcast(chosen), "doc_id").orderBy(F.xxhash64("doc_id"), "text").select("text", "toxic").toArrow())
    return train(found["text"].to_pylist(), found["toxic"].to_numpy() == 1)


def score(docs: DataFrame, model: ToxicityModel, keep: list[str], text_col: str = "text", name: str = "toxicity") -> DataFrame:
    """The ``keep`` columns of every row and ``name``, its toxicity from 0 to 1.

    The whole text is read. Null and empty texts get the score of a text in
    which nothing toxic is found."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            scores = pa.array([shared.value.score(t.as_py()) for t in batch["text to score"]], pa.float64())
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in keep), scores], [*keep, name])

    source = docs.select(*keep, F.col(text_col).cast("string").alias("text to score"))
    kinds = [f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep]
    return source.mapInArrow(run, ", ".join([*kinds, f"`{name}` double"]))


def held_out(doc_id) -> Column:
    """One document in four, by a checksum of its id, is never trained on."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def scored_documents(spark: SparkSession, data_dir: str, threshold: float = THRESHOLD) -> DataFrame:
    """Toxicity of every row of the documents table, by a model that has seen
    no held-out label."""
    docs, labels = (read_parquet(spark, table_path(data_dir, t)) for t in ("documents", "labels"))
    model = fit(docs, labels.filter(~held_out("doc_id")))
    return score(docs, model, ["doc_id"]).select(
        "doc_id", held_out("doc_id").alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= threshold).cast("int").alias("predicted"))
