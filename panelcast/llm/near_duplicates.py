"""Near-duplicate documents by MinHash banding and exact confirmation.

A document is the set of its word shingles. Documents are linked when the
Jaccard similarity of their sets reaches a threshold, and the documents that
links connect form one group, of which the smallest id stays.

1. Documents with equal sets form a class; only its smallest id goes on, so
   thousands of copies cost as much as one document.
2. Many universal hash functions give each set its minima. Bands of them are
   bucket keys: at the default 40 bands of 6, two sets at the threshold of
   0.8 miss each other in all bands about once in 200,000 pairs.
3. Each member of a bucket is compared with the bucket's hub, first by
   signature, then by its full set. Confirmed links give components.
4. Links that do not pass through a hub remain possible, so every bucket that
   still holds several components is compared exhaustively across them: in
   blocks of bounded size, on full sets, putting out only a spanning set of
   confirmed links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm import wordhash
from panelcast.llm.components import connected_components
from panelcast.session import scratch_path
from panelcast.sources.tables import read_parquet, table_path

U32, U64 = np.uint32, np.uint64
#: Members of one bucket that are compared in one task, and shingles that
#: they are compared on at a time.
BLOCK, COLUMNS = 256, 4096


class MinHash:
    """``bands`` times ``rows`` universal hash functions over 32-bit values."""

    def __init__(self, bands: int = 40, rows: int = 6, seed: int = 7):
        draw = np.random.default_rng(seed)
        self.bands, self.rows = bands, rows
        self.factor = (draw.integers(0, 2**32, (bands * rows, 1), dtype=U64) | U64(1)).astype(U32)
        self.shift = draw.integers(0, 2**32, (bands * rows, 1), dtype=U64).astype(U32)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        values = (shingles >> U64(32)).astype(U32)
        least = np.full(len(self.factor), 2**32 - 1, U32)
        for i in range(0, len(values), 2048):
            np.minimum(least, (values[i: i + 2048] * self.factor + self.shift).min(axis=1), out=least)
        return least

    def band_keys(self, signature: np.ndarray) -> np.ndarray:
        keys = np.arange(1, self.bands + 1, dtype=U64)
        for column in signature.reshape(self.bands, self.rows).T.astype(U64):
            keys = wordhash.mix(keys * U64(0x9E3779B97F4A7C15) + column)
        return keys.view(np.int64)


def _sets(batches: Iterator[pa.RecordBatch], shingle: int):
    for batch in wordhash.text_batches(batches, "text"):
        words = wordhash.hash_words(batch["text"], wordhash.NON_SPACE)
        yield batch["id"], [np.unique(wordhash.shingle_hashes(words.hashes[a:b], shingle))
                            for a, b in zip(words.first[:-1], words.first[1:])]


def _lists(rows: list[np.ndarray], kind) -> pa.Array:
    flat = np.concatenate(rows) if rows else np.empty(0, kind)
    return pa.ListArray.from_arrays(np.cumsum([0, *map(len, rows)]).astype(np.int32), pa.array(flat.view(kind)))


def sketches(docs: DataFrame, minhash: MinHash, shingle: int) -> DataFrame:
    """Per document its number of shingles, two 64-bit sums that identify the
    set, and its band keys (none for a document without words)."""

    def sketch(batches):
        for ids, sets in _sets(batches, shingle):
            once = [int(s.sum()) for s in sets]
            twice = [int(wordhash.mix(s ^ U64(0x5851F42D4C957F2D)).sum()) for s in sets]
            keys = [minhash.band_keys(minhash.signature(s)) if len(s) else np.empty(0, np.int64) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(list(map(len, sets)), pa.int64()), pa.array(np.array(once, U64).view(np.int64)),
                 pa.array(np.array(twice, U64).view(np.int64)), _lists(keys, np.int64)],
                ["id", "n_shingles", "set_a", "set_b", "bands"])

    return docs.mapInArrow(sketch, "id long, n_shingles long, set_a long, set_b long, bands array<long>")


def full_sets(docs: DataFrame, minhash: MinHash, shingle: int) -> DataFrame:
    """Per document its signature and its whole shingle set, sorted."""

    def full(batches):
        for ids, sets in _sets(batches, shingle):
            yield pa.RecordBatch.from_arrays(
                [ids, _lists([minhash.signature(s) for s in sets], np.int32), _lists(sets, np.int64)],
                ["id", "signature", "shingles"])

    return docs.mapInArrow(full, "id long, signature array<int>, shingles array<long>")


def _similar(common: int, a: int, b: int, percent: int) -> bool:
    return 100 * common >= percent * (a + b - common)


def confirm(pairs: DataFrame, percent: int) -> DataFrame:
    """Of candidate pairs with both signatures and sets, those whose sets are
    similar enough. A pair whose signatures agree five standard deviations
    too seldom is turned down without looking at the sets."""

    def check(batches):
        for batch in batches:
            kept = []
            columns = [batch[c] for c in ("sig_a", "set_a", "sig_b", "set_b")]
            for i in range(batch.num_rows):
                sig_a, set_a, sig_b, set_b = (c[i].values.to_numpy() for c in columns)
                share, n = percent / 100, len(sig_a)
                small, large = sorted((len(set_a), len(set_b)))
                if 100 * small < percent * large or np.mean(sig_a == sig_b) < share - 5 * (share * (1 - share) / n) ** 0.5:
                    continue
                if _similar(len(np.intersect1d(set_a, set_b, assume_unique=True)), small, large, percent):
                    kept.append(i)
            yield batch.select(["a", "b"]).take(pa.array(kept, pa.int64()))

    return pairs.mapInArrow(check, "a long, b long")


def _common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """The number of common elements of every two different sets (the
    diagonal leaves out elements that no other set has)."""
    values, column, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), list(map(len, sets)))
    shared = often > 1
    column, row = (np.cumsum(shared) - 1)[column][shared[column]], row[shared[column]]
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(shared.sum()), COLUMNS):
        a, b = np.searchsorted(column, (first, first + COLUMNS))
        has = np.zeros((len(sets), COLUMNS), np.float32)
        has[row[a:b], column[a:b] - first] = 1
        common += has @ has.T
    return common


def _links_across(ids, components, sets, percent: int) -> list[tuple[int, int]]:
    """Links that join what is still apart, as few as connect it."""
    size = np.array(list(map(len, sets)))
    common = _common_counts(sets)
    linked = 100 * common >= percent * (size[:, None] + size[None, :] - common)
    linked &= components[:, None] < components[None, :]
    root = {c: c for c in components.tolist()}

    def find(c):
        while root[c] != c:
            root[c] = c = root[root[c]]
        return c

    out = []
    for i, j in np.argwhere(linked):
        a, b = find(int(components[i])), find(int(components[j]))
        if a != b:
            root[a] = b
            out.append((int(ids[i]), int(ids[j])))
    return out


def link_rest(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Confirmed links between different components within a bucket.

    ``members`` has ``bucket, id, component``. Large buckets are cut into
    blocks, and every two blocks meet in a task of their own."""
    sizes = (members.groupBy("bucket")
             .agg(F.count("*").alias("n"), F.min("component").alias("lo"), F.max("component").alias("hi"))
             .filter("lo < hi").select("bucket", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    blocks = (members.join(sizes, "bucket").withColumn("own", own).withColumn("other", other)
              .select("bucket", "id", "component", F.least("own", "other").alias("x"),
                      F.greatest("own", "other").alias("y")))

    def compare(table: pa.Table) -> pa.Table:
        sets = [s.values.to_numpy().view(U64) for s in table["shingles"]]
        links = _links_across(table["id"].to_numpy(), table["component"].to_numpy(), sets, percent)
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()),
                         "b": pa.array([b for _, b in links], pa.int64())})

    return (blocks.join(sets.select("id", "shingles"), "id").groupBy("bucket", "x", "y")
            .applyInArrow(compare, "a long, b long"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5,
                    percent: int = 80, minhash: MinHash | None = None) -> DataFrame:
    """``id, n_shingles, component_id, kept`` per document.

    Words are what white space separates, with A-Z in lower case. A text
    shorter than one shingle is a single shingle; null, empty and blank texts
    have none and are linked with nothing. ``component_id`` is the smallest id
    reachable through links and ``kept`` marks the document that has it. A row
    without an id is returned, kept, and without a component. Other columns of
    ``docs`` are not read.
    """
    spark, minhash = docs.sparkSession, minhash or MinHash()
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    folder = scratch_path(spark, "near-duplicates")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{folder}/{name}")

    found = stored(sketches(docs, minhash, shingle), "sketches")
    known = found.filter("id is not null and n_shingles > 0")
    classes = known.groupBy("set_a", "set_b").agg(F.min("id").alias("class"))
    first = known.join(classes.select(F.col("class").alias("id")), "id", "left_semi")
    keys = first.select("id", F.explode("bands").alias("bucket")).distinct()
    hubs = (keys.groupBy("bucket").agg(F.min(F.struct(F.xxhash64("id", "bucket"), "id")).alias("hub"),
                                       F.count("*").alias("n"))
            .filter("n > 1").select("bucket", F.col("hub.id").alias("hub")))
    buckets = stored(keys.join(hubs, "bucket"), "buckets")
    sets = stored(full_sets(docs.join(buckets.select("id").distinct(), "id", "left_semi"), minhash, shingle), "sets")

    def side(name: str) -> DataFrame:
        return sets.select(F.col("id").alias(name), F.col("signature").alias(f"sig_{name}"),
                           F.col("shingles").alias(f"set_{name}"))

    pairs = (buckets.filter("id != hub")
             .select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b")).distinct())
    links = stored(confirm(pairs.join(side("a"), "a").join(side("b"), "b"), percent), "links")
    near = connected_components(links, "a", "b")
    members = buckets.join(near.withColumnRenamed("node", "id"), "id", "left").select(
        "bucket", "id", F.coalesce("component", "id").alias("component"))
    rest = stored(link_rest(members, sets, percent), "rest")
    groups = connected_components(links.union(rest), "a", "b").withColumnRenamed("node", "class")
    placed = classes.join(groups, "class", "left").select(
        "set_a", "set_b", F.coalesce("component", "class").alias("component"))
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("id"))
    return (found.join(placed, ["set_a", "set_b"], "left")
            .withColumn("component_id", F.when(F.col("id").isNotNull(), component))
            .select(F.col("id").alias(id_col), "n_shingles", "component_id",
                    F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept")))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents table on four-word shingles."""
    return near_duplicates(read_parquet(spark, table_path(data_dir, "documents")), shingle=4)
