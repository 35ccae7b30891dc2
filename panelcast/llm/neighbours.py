"""Approximate nearest neighbours along shifted space-filling curves.

Several random projections, each with its own shift, map every vector to a
point of a small cube, and the Hilbert curve through the cube gives it a key.
Vectors near each other tend to have near keys in one ordering or another.

Spark range-partitions each ordering into blocks. A query is compared with all
vectors in a window of blocks around its own in every ordering, and the best
of all windows are its neighbours. How wide the window must be depends on the
data: clustered vectors need a narrow one, vectors that point anywhere need
almost all blocks. So the width is measured: a small sample of queries is
compared with every vector, and the window is made just wide enough to hold the
wanted share of their true neighbours. Where it covers most of an ordering, the
others add nothing, and only as many are searched as make the work least.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.session import scratch_path
from panelcast.sources.tables import read_parquet, table_path

DIMENSIONS, BITS = 7, 9
HIT = "query_id long, away double, vec_id long"
#: A block grows with the table up to this many times its usual rows, as every block adds k hits per query.
LARGEST, BLOCKS = 16, 32


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position along the Hilbert curve of points with coordinates of ``bits``
    bits, one point per row."""
    x = cells.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in x:
            flip = (axis >> bit & 1).astype(bool)
            swap = np.where(flip, 0, (x[0] ^ axis) & low)
            axis ^= swap
            x[0] ^= np.where(flip, low, swap)
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= turn
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | (axis >> bit & 1)
    return key


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def lay_out(vectors: DataFrame, folder: str, dimension: int, orderings: int, rows_per_block: int, seed: int = 3) -> DataFrame:
    """Write ``ordering, key, vec_id, vector, block`` for every vector in every
    ordering. Blocks are numbered along all orderings, one after the other."""
    draw = np.random.default_rng(seed)
    axes = draw.normal(size=(orderings, dimension, DIMENSIONS))
    shifts = draw.uniform(-0.5, 0.5, (orderings, DIMENSIONS))

    def keys(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            points = _matrix(batch["vector"])
            points /= np.linalg.norm(points, axis=1, keepdims=True)
            for i in range(orderings):
                # A random projection of a unit vector is close to a standard normal variable.
                cells = np.clip((points @ axes[i] + shifts[i] + 3.5) / 7, 0, 1 - 1e-9) * (1 << BITS)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(points), i, np.int32)), pa.array(hilbert_keys(cells, BITS)), batch["vec_id"], batch["vector"]],
                    ["ordering", "key", "vec_id", "vector"])

    blocks = orderings * -(-vectors.count() // rows_per_block)
    laid = (vectors.mapInArrow(keys, "ordering int, key long, vec_id long, vector array<double>")
            .repartitionByRange(max(blocks, 1), "ordering", "key", "vec_id"))
    laid.withColumn("block", F.spark_partition_id()).write.parquet(folder)
    return vectors.sparkSession.read.schema("ordering int, key long, vec_id long, vector array<double>, block int").parquet(folder)


def best(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> pa.RecordBatch:
    """``query_id, away, vec_id``: per query the k vectors of largest inner
    product, ``away`` being the negative product, without itself. Products are
    summed in a fixed order, so equal vectors tie exactly and the smaller id wins."""
    found_by, products, found_ids = [], [], []
    step, groups = max(1, (1 << 21) // max(1, len(ids))), len(ids) // (4 * k)
    for first in range(0, len(queries), step):
        part, own = queries[first: first + step], query_ids[first: first + step]
        rough = part @ vectors.T
        rough[own[:, None] == ids[None, :]] = -np.inf
        # The k-th best of the maxima of 4 k groups is no better than the k-th best of all.
        top = rough[:, : groups * 4 * k].reshape(len(part), groups, 4 * k).max(axis=1) if groups else rough
        least = np.partition(top, -k, axis=1)[:, -k] if k <= top.shape[1] else np.full(len(part), -np.inf)
        slack = 1e-9 * (1 + np.abs(np.where(np.isfinite(least), least, 0)))
        query, found = np.nonzero((rough >= (least - slack)[:, None]) & np.isfinite(rough))
        exact = np.zeros(len(query))
        for axis in range(vectors.shape[1]):
            exact += part[query, axis] * vectors[found, axis]
        order = np.lexsort((ids[found], -exact, query))
        begins = np.searchsorted(query[order], np.arange(len(part)))
        order = order[np.arange(len(order)) - begins[query[order]] < k]
        found_by.append(own[query[order]])
        products.append(-exact[order])
        found_ids.append(ids[found[order]])
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in (found_by, products, found_ids)], ["query_id", "away", "vec_id"])


def _nearest_of(hits: DataFrame, k: int) -> DataFrame:
    """The k nearest distinct hits of each query, with their ``rank`` from 1."""
    order = Window.partitionBy("query_id").orderBy("away", "vec_id")
    return (hits.repartition("query_id").dropDuplicates(["query_id", "away", "vec_id"])
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k))


def window_width(layout: DataFrame, k: int, recall: float, sample: int, per_ordering: int) -> tuple[int, int]:
    """How many orderings to search and how many blocks to each side, so that they
    hold the wanted share of the true neighbours of ``sample`` queries with the
    fewest comparisons. Only those queries and neighbours come to the driver."""
    some = (layout.filter("ordering = 0").orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).select("vec_id", "vector").toArrow().combine_chunks())
    ids, points = some["vec_id"].to_numpy(), np.array(some["vector"].to_pylist())

    def scan(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            if batch.num_rows:
                yield best(points, ids, _matrix(batch["vector"]), batch["vec_id"].to_numpy(), k)

    true = _nearest_of(layout.filter("ordering = 0").select("vec_id", "vector").mapInArrow(scan, HIT), k)
    pairs = [(r.query_id, r.vec_id) for r in true.select("query_id", "vec_id").collect()]
    if not pairs:
        return 1, 0
    named = layout.sparkSession.createDataFrame([(int(i),) for i in {*ids.tolist(), *(v for _, v in pairs)}], "vec_id long")
    block: dict[int, dict[int, int]] = {}
    for row in layout.select("vec_id", "ordering", "block").join(F.broadcast(named), "vec_id").collect():
        block.setdefault(row.vec_id, {})[row.ordering] = row.block
    choices = []
    for used in range(1, len(block[pairs[0][0]]) + 1):
        gaps = sorted(min(abs(block[q][o] - block[v][o]) for o in range(used)) for q, v in pairs)
        width = gaps[min(len(gaps) - 1, int(np.ceil(recall * len(gaps))))]
        choices.append((used * min(2 * width + 1, per_ordering), used, width))
    return min(choices)[1:]


def nearest(vectors: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 20,
            orderings: int = 4, rows_per_block: int = 4096, recall: float = 0.97, sample: int = 200) -> DataFrame:
    """``query_id, rank, vec_id, score``: the k vectors of largest inner product
    found for every row that ``is_query`` marks, nearest first.

    Every vector but the query's own is a candidate; ties go to the smaller id.
    Rows without an id and vectors that are null, zero, of unusual length, or
    that hold nulls or non-finite numbers take no part. Rows that share an id
    are separate candidates and queries."""
    spark = vectors.sparkSession
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    vector = F.col(vector_col).cast("array<double>")
    usable = (vectors.select(F.col(id_col).cast("long").alias("vec_id"), vector.alias("vector"), is_query.alias("is_query"))
              .filter(F.col("vec_id").isNotNull() & F.forall("vector", finite) & F.exists("vector", lambda x: x != 0)))
    usual = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if usual is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    usable = usable.filter(F.size("vector") == usual.n)
    folder = scratch_path(spark, "orderings")
    rows = usable.count()
    rows_per_block = max(rows_per_block, min(LARGEST * rows_per_block, rows // BLOCKS))
    layout = lay_out(usable.select("vec_id", "vector"), folder, usual.n, orderings, rows_per_block)
    used, width = window_width(layout, k, recall, sample, -(-rows // rows_per_block))
    # A window ends with its ordering, also within a block that holds rows of two: there a vector would be found twice.
    ends = layout.filter(F.col("ordering") < used).groupBy("ordering").agg(F.min("block").alias("first"), F.max("block").alias("last"))
    asked = usable.filter("is_query").select("vec_id").distinct()
    # Queries of a block are compared in parts of bounded size.
    parts = F.lit(-(-asked.count() // 20_000) or 1)
    around = F.sequence(F.greatest("first", F.col("block") - width), F.least("last", F.col("block") + width))
    again = spark.read.schema(layout.schema).parquet(folder)  # cogroup wants columns of its own on each side
    queries = (again.join(asked, "vec_id").join(F.broadcast(ends), "ordering")
               .select("ordering", "vec_id", "vector", F.explode(around).alias("block")).dropDuplicates(["vec_id", "ordering", "block"])
               .withColumn("part", F.pmod(F.xxhash64("vec_id"), parts)))
    blocks = (layout.filter(F.col("ordering") < used)
              .select("ordering", "block", "vec_id", "vector", F.explode(F.sequence(F.lit(0).cast("long"), parts - F.lit(1).cast("long"))).alias("part")))

    def compare(own: pa.Table, near: pa.Table) -> pa.Table:
        if not own.num_rows or not near.num_rows:
            return pa.schema([("query_id", pa.int64()), ("away", pa.float64()), ("vec_id", pa.int64())]).empty_table()
        points, asked = (_matrix(t["vector"].combine_chunks()) for t in (near, own))
        return pa.Table.from_batches([best(asked, own["vec_id"].to_numpy(), points, near["vec_id"].to_numpy(), k)])

    hits = queries.groupBy("ordering", "block", "part").cogroup(blocks.groupBy("ordering", "block", "part")).applyInArrow(compare, HIT)
    return _nearest_of(hits, k).select("query_id", "rank", "vec_id", (-F.col("away")).alias("score"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth row of the embeddings table."""
    vectors = read_parquet(spark, table_path(data_dir, "embeddings"))
    return nearest(vectors, F.col("vec_id") % 20 == 0)
