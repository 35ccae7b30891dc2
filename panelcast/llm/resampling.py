"""Importance resampling of documents towards a target distribution.

Texts are bags of hashed words. A bucket's gain tells how much more frequent it
is in the target than in the documents, and a document's weight is the mean
gain of its features. Adding Gumbel noise to the weights and keeping the
highest scores draws without replacement, with chances that follow the weights.

Gains are an array of fixed size, looked up for all words of a batch at once. The draw needs
no sort of all scores: repeated counts over the stored scores close in on the
lowest score that still gets in, and on the largest document id among the
documents with exactly that score. Only drawn rows are sorted, by range
partitions, to give them ranks.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm import wordhash
from panelcast.llm.steps import numbered, stored
from panelcast.session import scratch_path
from panelcast.sources.tables import read_parquet, table_path

#: Halvings of the search interval that one count job answers.
HALVINGS = 4


@dataclass(frozen=True)
class Settings:
    """Longest feature in words, number of hash buckets, share to draw in percent,
    fewest words of a document that can be drawn, and the seed of the noise."""

    longest: int = 1
    buckets: int = 10_000
    percent: int = 10
    min_words: int = 20
    seed: int = 2024


def hashed_features(texts: pa.Array, settings: Settings) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For runs of 1, 2... words: each run's text number and bucket, and the
    number of words per text. A spelling is hashed once per call."""
    words = wordhash.hash_words(texts, wordhash.ALPHANUMERIC)
    spelled, at = words.spelled()
    spelled, n_words, keys = spelled.tobytes(), np.diff(words.first), words.hashes
    text = np.repeat(np.arange(len(texts)), n_words)
    for length in range(1, settings.longest + 1):
        if length > 1:
            keys = wordhash.mix(keys[:-1]) + words.hashes[length - 1:]
        run = np.flatnonzero(text[length - 1:] == text[: max(0, len(text) - length + 1)])
        _, first, same = np.unique(keys[run], return_index=True, return_inverse=True)
        begin, end = at[run[first]].tolist(), (at[run[first] + length] - 1).tolist()
        crc = np.fromiter((zlib.crc32(spelled[a:b]) for a, b in zip(begin, end)), np.int64, len(first))
        yield text[run], (crc % settings.buckets)[same], n_words


def bucket_counts(texts: DataFrame, text_col: str, settings: Settings) -> list[int]:
    """How many features fall into each bucket, over all texts."""

    def count(batches: Iterator[pa.RecordBatch]):
        total = np.zeros(settings.buckets, np.int64)
        for batch in wordhash.text_batches(batches, "text"):
            for _, bucket, _ in hashed_features(batch["text"], settings):
                total += np.bincount(bucket, minlength=settings.buckets)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["bucket", "n"])

    found = (texts.select(F.col(text_col).cast("string").alias("text")).mapInArrow(count, "bucket long, n long")
             .groupBy("bucket").agg(F.sum("n").alias("n")).collect())
    counts = [0] * settings.buckets
    for row in found:
        counts[row["bucket"]] = row["n"]
    return counts


def gains(source: list[int], target: list[int]) -> list[int]:
    """Per bucket 1000 times the logarithm of the target's share over the
    source's, with one added to every count, rounded down."""
    size = len(source)
    all_source, all_target = float(sum(source) + size), float(sum(target) + size)
    return [math.floor(1000 * math.log((t + 1.0) * all_source / ((s + 1.0) * all_target))) for s, t in zip(source, target)]


def scored(docs: DataFrame, gain: list[int], settings: Settings, id_col: str, text_col: str) -> DataFrame:
    """``id, n_words, n_features, weight, score`` per row."""
    gain_array = np.array(gain, np.int64)

    def weigh(batches: Iterator[pa.RecordBatch]):
        for batch in wordhash.text_batches(batches, "text"):
            features, total = (np.zeros(batch.num_rows, np.int64) for _ in range(2))
            for text, bucket, n_words in hashed_features(batch["text"], settings):
                features += np.bincount(text, minlength=batch.num_rows)
                np.add.at(total, text, gain_array[bucket])
            weight = total // np.maximum(features, 1)
            yield pa.RecordBatch.from_arrays([batch["id"], *map(pa.array, (n_words.astype(np.int64), features, weight))],
                                             ["id", "n_words", "n_features", "weight"])

    counted = (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
               .mapInArrow(weigh, "id long, n_words long, n_features long, weight long"))
    digest = F.sha2(F.concat(F.lit(f"{settings.seed}:"), F.col("id").cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 4294967296.0
    return counted.withColumn("score", F.col("weight") + F.floor(F.log(-F.log(uniform)) * -1000.0))


def smallest_reaching(values: DataFrame, wanted: int) -> int:
    """The smallest value v such that at least ``wanted`` rows are <= v.

    ``values`` has one column of whole numbers and at least ``wanted`` rows."""
    value = F.col(values.columns[0])
    low, high = values.agg(F.min(value), F.max(value)).first()
    while low < high:
        parts = 1 << HALVINGS
        cuts = sorted({low + (high - low) * i // parts for i in range(parts)})
        reached = values.agg(*(F.count_if(value <= c) for c in cuts)).first()
        for cut, rows in zip(cuts, reached):
            if rows >= wanted:
                high = cut
                break
            low = cut + 1
    return high


def resample(docs: DataFrame, target: DataFrame, settings: Settings | None = None, id_col: str = "doc_id",
             text_col: str = "text", target_col: str = "text") -> DataFrame:
    """``id, n_features, weight, score, rank`` for every row of ``docs``.

    Of the rows with ``min_words`` words or more, ``percent`` in a hundred (rounded
    down) are drawn: those of highest score, ties to the smaller id. They have
    ranks 1, 2, 3... in that order, all others a null rank. A null or empty text has
    no features and weight 0. A row without an id has no score and is never drawn.
    Of rows equal in id and score, those with fewer features go first. Other
    columns are not read."""
    settings = settings or Settings()
    folder = scratch_path(docs.sparkSession, "resampling")
    gain = gains(bucket_counts(docs, text_col, settings), bucket_counts(target, target_col, settings))
    scores = stored(scored(docs, gain, settings, id_col, text_col), f"{folder}/scores")
    able = scores.filter((F.col("n_words") >= settings.min_words) & F.col("score").isNotNull())
    wanted = able.count() * settings.percent // 100
    drawn = F.lit(False)
    if wanted:
        lowest = -smallest_reaching(able.select(-F.col("score")), wanted)
        above = able.filter(F.col("score") > lowest).count()
        last = smallest_reaching(able.filter(F.col("score") == lowest).select("id"), wanted - above)
        drawn = ((F.col("n_words") >= settings.min_words) & F.col("score").isNotNull()
                 & ((F.col("score") > lowest) | ((F.col("score") == lowest) & (F.col("id") <= last))))
    columns = [F.col("id").alias(id_col), "n_features", "weight", "score"]
    order = [F.col("score").desc(), F.col("id").asc(), F.col("n_features").asc()]
    ranked = numbered(scores.filter(drawn), order, f"{folder}/drawn", "place")
    rank = F.when(F.col("place") < wanted, F.col("place") + 1)
    return (ranked.select(*columns, rank.alias("rank"))
            .union(scores.filter(F.coalesce(~drawn, F.lit(True))).select(*columns, F.lit(None).cast("long"))))


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents table, drawn towards the words of the benchmark."""
    documents, benchmark = (read_parquet(spark, table_path(data_dir, name)) for name in ("documents", "benchmark"))
    return resample(documents, benchmark)
