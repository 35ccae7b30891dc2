"""Collocations: phrases that occur more often than their parts suggest.

Frequent phrases are mined with a sample. Documents of the sample propose words
and phrases; a full pass over all documents then counts every proposed phrase
together with its border, which is every other phrase whose parts were all
proposed. A border phrase that turns out frequent may be part of longer
phrases that nobody counted, so further passes count just those, until none is
left. The result is exact whatever the sample holds; a good sample only saves
passes.

What was proposed is kept in a bit table of fixed size, looked up by hash. Two
phrases that share a bit cost some needless counting and change no result: in
the end, phrases that passed are counted by their spelling.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.llm import wordhash
from panelcast.llm.byte_bpe import ranges
from panelcast.llm.steps import stored
from panelcast.session import scratch_path
from panelcast.sources.tables import read_parquet, table_path

U64 = np.uint64
#: Phrases end at these characters.
BREAK = np.zeros(256, bool)
BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
WORD_BYTES = ~BREAK
WORD_BYTES[[0x20, 0x09]] = False
#: One document in so many is in the sample.
SAMPLE = 16
#: The bit table has two to this power bits.
TABLE_BITS = 27
#: Phrases gathered in a task before equal ones are counted together.
GATHERED = 1 << 21


class Proposed:
    """A set of phrase hashes of fixed size, which may hold some more."""

    def __init__(self, table: np.ndarray | None = None):
        self.table = np.zeros(1 << (TABLE_BITS - 3), np.uint8) if table is None else table

    def has(self, keys: np.ndarray) -> np.ndarray:
        bit = keys >> U64(64 - TABLE_BITS)
        return (self.table[bit >> U64(3)] >> (bit & U64(7)).astype(np.uint8) & 1).view(bool)

    def with_keys(self, keys: DataFrame) -> Proposed:
        """This set and the ``key`` column, whose bits are put together in Spark."""
        bit = F.shiftrightunsigned("key", 64 - TABLE_BITS) + 1
        parts = (keys.groupBy(F.bitmap_bucket_number(bit).alias("part"))
                 .agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).collect())
        table = self.table.copy()
        for row in parts:
            bits = np.frombuffer(row["bits"], np.uint8)
            table[(row["part"] - 1) * len(bits): row["part"] * len(bits)] |= bits
        return Proposed(table)


def phrases(batch: pa.RecordBatch, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, wordhash.Words]]:
    """For 1 to ``longest`` words: the length, a hash at every word, and whether
    a phrase of that length begins there. Hashes tell languages apart."""
    words = wordhash.hash_words(batch["text"], WORD_BYTES)
    n_words, breaks = np.diff(words.first), np.cumsum(BREAK[words.data])
    own = wordhash.mix(words.hashes ^ np.repeat(batch["lang_hash"].to_numpy().view(U64), n_words))
    joined = breaks[words.start[1:]] == breaks[words.end[:-1] - 1]
    keys, there = own, np.ones(len(own), bool)
    for length in range(1, longest + 1):
        yield length, keys, there, words
        keys = wordhash.mix(keys[:-1]) + own[length:]
        there = there[:-1] & joined[length - 1:]


def _added_up(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, same = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
    return keys, np.bincount(same, np.concatenate([n for _, n in parts]), len(keys)).astype(np.int64)


def count_keys(texts: DataFrame, longest: int, new: Proposed | None, old: Proposed | None) -> DataFrame:
    """``length, key, n``: phrases whose parts are all in ``new`` and not all in
    ``old``. Single words have no parts: they are counted unless there is an
    ``old``. Without ``new``, all phrases are."""
    shared = texts.sparkSession.sparkContext.broadcast((new, old))

    def run(batches: Iterator[pa.RecordBatch]):
        new, old = shared.value
        gathered = {length: [] for length in range(1, longest + 1)}

        def flush(length):
            keys, n = _added_up(gathered[length])
            gathered[length] = []
            return pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), length, np.int32)), pa.array(keys.view(np.int64)), pa.array(n)],
                                              ["length", "key", "n"])

        for batch in (b for whole in batches for b in wordhash.text_batches([whole], "text")):
            parts_new = parts_old = None
            for length, keys, there, _ in phrases(batch, longest):
                if length > 1 and new:
                    there = there & parts_new[:-1] & parts_new[1:]
                if old:
                    there = there & ~(parts_old[:-1] & parts_old[1:]) if length > 1 else np.zeros_like(there)
                if new and length < longest:
                    parts_new, parts_old = new.has(keys), old.has(keys) if old else None
                found, n = np.unique(keys[there], return_counts=True)
                gathered[length].append((found, n))
                if sum(len(k) for k, _ in gathered[length]) > GATHERED:
                    yield flush(length)
        for length, parts in gathered.items():
            if parts:
                yield flush(length)

    return (texts.select("text", "lang_hash").mapInArrow(run, "length int, key long, n long")
            .groupBy("length", "key").agg(F.sum("n").alias("n")))


def frequent_keys(texts: DataFrame, longest: int, least: int, folder: str) -> Proposed:
    """Every phrase of up to ``longest`` words that occurs ``least`` times."""
    sample = texts.filter(F.pmod(F.xxhash64("text"), F.lit(SAMPLE)) == 0)
    proposed, counted, frequent, number = Proposed(), None, Proposed(), 0
    if longest > 1:
        proposed = proposed.with_keys(count_keys(sample, longest - 1, None, None).filter(F.col("n") >= max(2, least // SAMPLE)))
    while True:
        found = stored(count_keys(texts, longest, proposed, counted).filter(F.col("n") >= least), f"{folder}/pass-{number}")
        frequent = frequent.with_keys(found)
        grown = proposed.with_keys(found.filter(F.col("length") < longest))
        if np.array_equal(grown.table, proposed.table):
            return frequent
        proposed, counted, number = grown, proposed, number + 1


def spell_phrases(texts: DataFrame, longest: int, frequent: Proposed) -> DataFrame:
    """``lang, length, phrase, n`` counted by spelling, and a row of length 0
    with all words of each language."""
    shared = texts.sparkSession.sparkContext.broadcast(frequent)
    names = ["lang", "length", "phrase", "n"]

    def run(batches: Iterator[pa.RecordBatch]):
        for batch in (b for whole in batches for b in wordhash.text_batches([whole], "text")):
            for length, keys, there, words in phrases(batch, longest):
                if length == 1:
                    spelled, at = words.spelled()
                    text = np.repeat(np.arange(batch.num_rows), np.diff(words.first))
                    yield pa.RecordBatch.from_arrays([batch["lang"], pa.array(np.zeros(batch.num_rows, np.int32)),
                                                      pa.array([""] * batch.num_rows), pa.array(np.diff(words.first).astype(np.int64))], names)
                if length > 1:  # A frequent phrase has frequent parts.
                    there = there & parts[:-1] & parts[1:]
                where = np.flatnonzero(there)
                where = where[shared.value.has(keys[where])]
                parts = np.zeros(len(keys), bool)
                parts[where] = True
                _, first, n = np.unique(keys[where], return_index=True, return_counts=True)
                where = where[first]
                sizes = at[where + length] - 1 - at[where]
                offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                phrase = pa.StringArray.from_buffers(len(where), pa.py_buffer(offsets), pa.py_buffer(spelled[ranges(at[where], sizes)]))
                yield pa.RecordBatch.from_arrays([batch["lang"].take(pa.array(text[where])), pa.array(np.full(len(where), length, np.int32)),
                                                  phrase, pa.array(n.astype(np.int64))], names)

    return (texts.select("text", "lang", "lang_hash").mapInArrow(run, "lang string, length int, phrase string, n long")
            .groupBy("lang", "length", "phrase").agg(F.sum("n").alias("n")))


def weakest_cuts(counts: DataFrame, longest: int) -> DataFrame:
    """``lang, length, phrase, a, l, r, score`` of phrases of two words or more,
    at the cut into two parts where they hold together least."""
    known = counts.filter(F.col("length").between(1, longest - 1))
    words = F.split("phrase", " ")
    cuts = (counts.filter("length > 1").withColumn("k", F.explode(F.sequence(F.lit(1), F.col("length") - 1)))
            .select("lang", "length", "phrase", F.col("n").alias("a"), "k",
                    F.array_join(F.slice(words, F.lit(1), F.col("k")), " ").alias("head"),
                    F.array_join(F.slice(words, F.col("k") + 1, F.col("length")), " ").alias("tail")))
    for part, name in (("head", "l"), ("tail", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(part), F.col("n").alias(name)), ["lang", part])
    # Decimals of 38 digits hold these products exactly for counts of up to 15 digits.
    a, l, r = (F.col(c).cast("decimal(15,0)") for c in "alr")
    exact = cuts.withColumn("over", a * a * F.lit(1_000_000).cast("decimal(7,0)")).withColumn("under", l * r)
    scored = exact.withColumn("score", F.expr("over DIV under"))
    return (scored.groupBy("lang", "length", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
            .select("lang", "length", "phrase", "a", "cut.l", "cut.r", "cut.score"))


def without_fragments(candidates: DataFrame, counts: DataFrame, share: int) -> DataFrame:
    """Candidates but those inside a longer phrase of ``counts`` that makes up
    ``share`` percent of their occurrences or more."""
    words = F.split("phrase", " ")
    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("length") - 1), lambda n: F.transform(
        F.sequence(F.lit(1), F.col("length") - n + 1), lambda i: F.array_join(F.slice(words, i, n), " "))))
    longer = (counts.filter("length > 2").select("lang", F.explode(inner).alias("phrase"), "n")
              .groupBy("lang", "phrase").agg(F.max("n").alias("within")))
    return (candidates.join(longer, ["lang", "phrase"], "left")
            .filter(F.coalesce(F.col("within") * 100 < F.col("a") * share, F.lit(True))).drop("within"))


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, share: int = 50, top: int = 2000,
                 text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: each language's ``top`` phrases.

    Words are what spaces and tabs separate, with A-Z in lower case; phrases do not
    reach across ``. , ; : ! ?`` or line ends. ``a`` counts a phrase's occurrences
    (``least`` or more), ``l`` and ``r`` those of its two parts and ``n`` all words
    of the language. The score is a million times a * a / (l * r), rounded down, at
    the cut where that is lowest. Ties go to the larger count, then to the phrase
    first in byte order. Documents without a language count as ``und``, null and
    empty texts have no phrases, repeated rows all count. Other columns are not read."""
    lang = F.coalesce(F.col(lang_col).cast("string"), F.lit("und"))
    texts = docs.select(F.col(text_col).cast("string").alias("text"), lang.alias("lang"), F.xxhash64(lang).alias("lang_hash"))
    folder = scratch_path(docs.sparkSession, "collocations")
    frequent = frequent_keys(texts, longest, least, folder)
    counts = stored(spell_phrases(texts, longest, frequent).filter((F.col("n") >= least) | (F.col("length") == 0)), f"{folder}/counts")
    best = without_fragments(weakest_cuts(counts, longest), counts, share)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), F.asc("phrase"))
    ranked = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    total = counts.filter("length = 0").select("lang", "n")
    return ranked.join(total, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collocations of two and three words in the documents table, by language."""
    return collocations(read_parquet(spark, table_path(data_dir, "documents")))
