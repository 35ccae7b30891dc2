"""Benchmark passages in training documents, found in a positional inverted index.

The index is a stored table. Each row is a segment: the postings of a few
megabytes of whole documents, sorted by term, then by position. Segments are
built and searched one by one, so neither step shuffles anything.

A phrase is looked up from its rarest term in the segment. The term's
positions, less its offset in the phrase, are the places where the phrase may
begin; the lists of the other terms, rarest first, cut them down until none or
only real matches remain. With a ``slop`` above 0 each term may stand that many
words away from its place, which finds proximity matches too.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.llm import wordhash
from panelcast.session import scratch_path
from panelcast.sources.tables import read_parquet, table_path

INDEX = ("segment long, doc_ids array<long>, first array<int>, "
         "terms array<long>, begins array<int>, positions array<int>")
HITS = "segment long, doc int, item_id long, start int, end int"
#: Text per segment. Larger segments repeat fewer terms and need more memory to build.
SEGMENT_BYTES = 4 << 20
#: Encoded size of the stored segments that are written or read at a time. By default Parquet first
#: looks at the size after 100 rows, and 100 segments fill several hundred megabytes in every task.
ROW_GROUP = {"parquet.block.size": 8 << 20, "parquet.page.size.row.check.min": 1, "parquet.page.size.row.check.max": 1}
#: Phrase words that one search holds in each task; more go in further searches.
WORDS_PER_SEARCH = 1_000_000


def build_index(docs: DataFrame) -> DataFrame:
    """Index segments of ``id, text``.

    Word i of a document has position ``first[doc] + i``. One position stays
    empty after each document, so that exact phrases end with it."""

    def index(batches: Iterator[pa.RecordBatch]):
        segment = TaskContext.get().partitionId() << 32
        for batch in wordhash.text_batches(batches, "text", SEGMENT_BYTES):
            words = wordhash.hash_words(batch["text"], wordhash.ALPHANUMERIC)
            count = np.diff(words.first)
            position = np.arange(len(words.hashes)) + np.repeat(np.arange(len(count)), count)
            order = np.argsort(words.hashes, kind="stable")
            terms, begins = np.unique(words.hashes[order], return_index=True)
            row = {"segment": segment, "doc_ids": batch["id"].to_pylist(), "first": words.first + np.arange(len(count) + 1),
                   "terms": terms.view(np.int64), "begins": np.append(begins, len(order)), "positions": position[order]}
            kinds = [pa.int64(), *map(pa.list_, (pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int32()))]
            yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row.values(), kinds)], list(row))
            segment += 1

    return docs.mapInArrow(index, INDEX)


@dataclass
class Phrases:
    """Phrases of up to ``terms.shape[1]`` words; terms beyond ``length`` are 0."""

    item: np.ndarray
    length: np.ndarray
    terms: np.ndarray


def phrases_of(items: pa.Table, window: int) -> Phrases:
    """Every run of ``window`` words of each item, or the whole of a shorter one."""
    words = wordhash.hash_words(items["text"].combine_chunks(), wordhash.ALPHANUMERIC)
    rows, ids, lengths = [], [], []
    for item, a, b in zip(items["id"].to_pylist(), words.first[:-1], words.first[1:]):
        length = min(window, b - a)
        if length:
            runs = np.lib.stride_tricks.sliding_window_view(words.hashes[a:b], length)
            rows.append(np.pad(runs, ((0, 0), (0, window - length))))
            ids += [item] * len(runs)
            lengths += [length] * len(runs)
    terms = np.concatenate(rows) if rows else np.empty((0, window), np.uint64)
    return Phrases(np.array(ids, np.int64), np.array(lengths, np.int64), terms)


def _search_segment(phrases: Phrases, first, terms, begins, positions, slop: int):
    """Pairs of a phrase's number and the sorted positions where it starts. All
    its words stand in one document."""
    if not len(terms):
        return
    at = np.minimum(np.searchsorted(terms, phrases.terms), len(terms) - 1)
    used = np.arange(phrases.terms.shape[1]) < phrases.length[:, None]
    often = np.where(used, np.where(terms[at] == phrases.terms, begins[at + 1] - begins[at], 0), np.iinfo(begins.dtype).max)
    for i in np.flatnonzero(often.min(axis=1, initial=1) > 0):
        rarest_first = np.argsort(often[i], kind="stable")[: phrases.length[i]]
        starts = None
        for offset in rarest_first:
            places = positions[begins[at[i, offset]]: begins[at[i, offset] + 1]]
            if starts is None:
                starts, doc = places - offset, np.searchsorted(first, places, "right")
                continue
            earliest = np.maximum(starts + offset - slop, first[doc - 1])
            near = places[np.minimum(np.searchsorted(places, earliest), len(places) - 1)]
            close = (near >= earliest) & (near <= starts + offset + slop) & (near < first[doc])
            starts, doc = starts[close], doc[close]
            if not len(starts):
                break
        if len(starts):
            yield i, starts


def search(index: DataFrame, phrases: Phrases, slop: int = 0) -> DataFrame:
    """Where phrases occur: segment, document within it, item, first word and
    the word after the last. Overlapping places of one item come as one."""
    shared = index.sparkSession.sparkContext.broadcast(phrases)

    def find(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            for row in range(batch.num_rows):
                first, terms, begins, positions = (
                    batch[c][row].values.to_numpy() for c in ("first", "terms", "begins", "positions"))
                found = [(phrases.item[i], s, s + phrases.length[i]) for phrases in [shared.value]
                         for i, starts in _search_segment(phrases, first, terms.view(np.uint64), begins, positions, slop)
                         for s in starts.tolist()]
                spans: list[list[int]] = []
                for item, start, end in sorted(found):
                    doc = int(np.searchsorted(first, start, "right")) - 1
                    start, end = max(start - first[doc], 0), min(end, first[doc + 1] - 1) - first[doc]
                    if spans and spans[-1][:2] == [doc, item] and start <= spans[-1][3]:
                        spans[-1][3] = max(end, spans[-1][3])
                    else:
                        spans.append([doc, item, start, end])
                columns = list(zip(*spans)) or [[]] * 4
                yield pa.RecordBatch.from_arrays(
                    [pa.array([batch["segment"][row].as_py()] * len(spans), pa.int64()), pa.array(columns[0], pa.int32()),
                     pa.array(columns[1], pa.int64()), *(pa.array(c, pa.int32()) for c in columns[2:])],
                    ["segment", "doc", "item_id", "start", "end"])

    return index.select("segment", "first", "terms", "begins", "positions").mapInArrow(find, HITS)


def contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_id_col: str = "item_id", item_text_col: str = "text", window: int = 10,
                  slop: int = 0) -> DataFrame:
    """Per document ``id, n_words, n_hit, item_ids, spans``.

    Words are runs of digits, letters and characters beyond ASCII, with A-Z in
    lower case. A document matches an item where ``window`` words of the item
    in a row occur in it (all of a shorter item's words). ``n_hit`` counts the
    words inside any match, ``spans`` gives each item's matches as word numbers
    and ``item_ids`` lists the items, sorted as text. Null and empty documents
    have no words; items without an id or words match nothing. Every row of
    ``docs`` gives one row, repeated ids and null ids included.

    Items are searched in blocks of a fixed number of words, so a benchmark
    of any size needs the same memory.
    """
    spark = docs.sparkSession
    folder = scratch_path(spark, "positional-index")
    build_index(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
                ).write.options(**ROW_GROUP).parquet(folder)
    index = spark.read.schema(INDEX).parquet(folder)
    items = items.select(F.col(item_id_col).cast("long").alias("id"),
                         F.col(item_text_col).cast("string").alias("text")).dropna()
    words = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-(words // 2 + 1) // WORDS_PER_SEARCH)
    hits = reduce(DataFrame.union, (
        search(index, phrases_of(items.filter(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == i).toArrow(), window), slop)
        for i in range(blocks)))
    order = Window.partitionBy("segment", "doc").orderBy("start", "end")
    before = F.coalesce(F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    matched = (hits.withColumn("new", F.greatest(F.lit(0), F.col("end") - F.greatest("start", before)))
               .groupBy("segment", "doc")
               .agg(F.sum("new").alias("n_hit"), F.collect_set(F.col("item_id").cast("string")).alias("item_ids"),
                    F.collect_list(F.struct("item_id", "start", "end")).alias("spans")))
    each = index.select("segment", "first", F.posexplode("doc_ids").alias("doc", "id")).select(
        "segment", "doc", "id", (F.element_at("first", F.col("doc") + 2) - F.element_at("first", F.col("doc") + 1) - 1)
        .cast("long").alias("n_words"))
    return each.join(matched, ["segment", "doc"], "left").select(
        F.col("id").alias(id_col), "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.array_sort(F.coalesce("item_ids", F.array().cast("array<string>"))).alias("item_ids"),
        F.coalesce("spans", F.array().cast("array<struct<item_id:bigint,start:int,end:int>>")).alias("spans"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document stands in the benchmark table's items."""
    docs, items = (read_parquet(spark, table_path(data_dir, t)) for t in ("documents", "benchmark"))
    return contamination(docs, items).select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
