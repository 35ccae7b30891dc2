"""Packing of documents into training sequences of a fixed number of tokens.

How well documents can be packed depends on their lengths alone, and there are
no more lengths than a sequence has tokens. So the plan is made for the
histogram of lengths, whose size does not grow with the corpus:

1. A configuration is a set of lengths that fit into one sequence together. The
   linear program asks for the least number of configurations that cover the
   histogram. It is solved by multiplicative weights: every length has a price,
   which falls exponentially the more of its documents are covered. A dynamic
   program over the knapsack of one sequence finds the most valuable
   configuration through every length at these prices.
2. Numbers of configurations are rounded to whole ones within what is there.
   Whatever that leaves goes through the program once more, and the rest into
   the fullest sequence with room for it.

Documents are then numbered by length in Spark, and each looks up its sequence
and its place there by its number.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm import byte_bpe, wordhash
from panelcast.llm.steps import numbered, stored
from panelcast.session import scratch_path
from panelcast.sources.tables import read_parquet, table_path

#: Price steps, how far one step covers a length, and how fast prices fall.
STEPS, COVER, FALL = 250, 0.1, 0.1
#: Times that the linear program is solved: for all documents, then for what rounding left.
PROGRAMS = 2

Configuration = tuple[tuple[int, int], ...]


def knapsack(lengths: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """For every room up to ``capacity``: the room that its most valuable
    filling takes up, and the index of one length in that filling (-1: none)."""
    value, item, used = np.zeros(capacity + 1), np.full(capacity + 1, -1), np.zeros(capacity + 1, np.int64)
    fitting = np.searchsorted(lengths, np.arange(capacity + 1), "right")
    for room in range(int(lengths[0]), capacity + 1):
        n = fitting[room]
        values = value[room - lengths[:n]] + prices[:n]
        best = int(values.argmax())
        if values[best] > value[room - 1]:
            value[room], item[room], used[room] = values[best], best, room
        else:
            value[room], item[room], used[room] = value[room - 1], item[used[room - 1]], used[room - 1]
    return used, item


def best_through_each(lengths: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The most valuable configuration that holds each length, as entries
    ``configuration, length index, times``."""
    used, item = knapsack(lengths, prices, capacity)
    number = open_ones = np.arange(len(lengths))
    room, pairs = used[capacity - lengths], [number * len(lengths) + number]
    while len(open_ones := open_ones[item[room] >= 0]):
        room = room[item[room] >= 0]
        pairs.append(open_ones * len(lengths) + item[room])
        room = used[room - lengths[item[room]]]
    entry, times = np.unique(np.concatenate(pairs), return_counts=True)
    return entry // len(lengths), entry % len(lengths), times


def solve(lengths: np.ndarray, needed: np.ndarray, capacity: int) -> dict[Configuration, float]:
    """Configurations and how often each is used, in fractions, so that about
    half of all lengths are covered in full and none many times over."""
    covered, uses = np.zeros(len(lengths)), defaultdict(float)
    for _ in range(STEPS):
        prices = lengths * np.exp(-FALL * (covered - covered.min()))
        config, index, times = best_through_each(lengths, prices, capacity)
        begins = np.searchsorted(config, np.arange(len(lengths)))
        # No length may gain more than COVER in one step, however many configurations share it.
        use = COVER * np.minimum.reduceat(needed[index] / times, begins)
        gain = np.bincount(index, times * use[config], len(lengths)) / needed
        use *= np.minimum.reduceat(np.minimum(1, COVER / gain)[index], begins)
        covered += np.bincount(index, times * use[config], len(lengths)) / needed
        index, times, ends = index.tolist(), times.tolist(), [*begins[1:].tolist(), len(index)]
        for a, b, u in zip(begins.tolist(), ends, use.tolist()):
            uses[tuple(zip(index[a:b], times[a:b]))] += u
        if covered.min() >= 1:
            break
    level = float(np.median(covered))
    return {c: u / level for c, u in uses.items()}


def best_fit(lengths: np.ndarray, left: np.ndarray, capacity: int) -> list[tuple[int, Configuration]]:
    """Longest first, each into the fullest open sequence that has room. Equal
    sequences are filled together, so the work depends on the number of lengths."""
    open_groups: dict[int, list[list]] = defaultdict(list)
    for index in np.argsort(-lengths):
        length, rest = int(lengths[index]), int(left[index])
        while rest:
            room = min((r for r, groups in open_groups.items() if groups and r >= length), default=None)
            copies, items = open_groups[room].pop() if room else (rest, ())
            times = min((room or capacity) // length, rest)
            filled = min(copies, rest // times)
            if room and copies > filled:
                open_groups[room].append([copies - filled, items])
            open_groups[(room or capacity) - times * length].append([filled, (*items, (int(index), times))])
            rest -= filled * times
    return [(copies, items) for groups in open_groups.values() for copies, items in groups]


@dataclass
class Plan:
    """Runs of documents in order of length that go to places of one kind.

    Document ``first + i`` of all goes to sequence ``sequence + i // times``, at
    ``offset`` plus ``i % times`` times its length."""

    first: np.ndarray
    sequence: np.ndarray
    times: np.ndarray
    offset: np.ndarray
    n_sequences: int


def plan(histogram: dict[int, int], capacity: int) -> Plan:
    """Pack ``{length: documents}`` into few sequences of ``capacity`` tokens."""
    lengths = np.array(sorted(histogram), np.int64)
    left = np.array([histogram[n] for n in lengths.tolist()], np.int64)
    groups: list[tuple[int, Configuration]] = []
    for _ in range(PROGRAMS):
        some = np.flatnonzero(left)
        if not len(some):
            break
        carried = 0.5
        for config, uses in solve(lengths[some], left[some], capacity).items():
            carried += uses
            config = tuple((int(some[i]), n) for i, n in config)
            copies = min(int(carried), *(int(left[i]) // n for i, n in config))
            carried -= int(carried)
            if copies:
                groups.append((copies, config))
                for i, n in config:
                    left[i] -= copies * n
    groups += best_fit(lengths, left, capacity)
    number = np.cumsum([0, *(histogram[n] for n in lengths.tolist())]).tolist()
    runs, sequence = [], 0
    for copies, config in groups:
        offset = 0
        for i, times in config:
            runs.append((number[i], sequence, times, offset))
            number[i] += copies * times
            offset += times * int(lengths[i])
        sequence += copies
    columns = np.array(sorted(runs), np.int64).reshape(-1, 4).T
    return Plan(*columns, sequence)


class Encoder:
    """A byte-level BPE vocabulary file read for the tiktoken library, which
    merges by token number; its ids equal those of the tokenizers library."""

    def __init__(self, path: str):
        bpe = byte_bpe.load(path)
        if (np.diff(bpe.made) <= 0).any():
            raise ValueError("token numbers do not follow the order of merges")
        ends = np.cumsum(bpe.byte_count)
        content = {bpe.bytes[a:b].tobytes(): i for i, (a, b) in enumerate(zip(ends - bpe.byte_count, ends)) if b > a}
        ranks = {token: i for token, i in content.items() if i not in bpe.special.values()}
        self.library = tiktoken.Encoding("vocabulary", pat_str=byte_bpe.WORDS.pattern, mergeable_ranks=ranks, special_tokens=bpe.special)

    def encode(self, text: str | None, end_id: int) -> np.ndarray:
        return np.append(self.library.encode_to_numpy(text or "", allowed_special="all"), end_id).astype("<u4")


def pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, piece, start, length, ids``: each whole text's ids and the end id.

    A document longer than ``capacity`` is cut so that only its first piece can be
    shorter. ``start`` counts the document's ids before the piece; ``ids`` holds
    them as little-endian numbers of 32 bits. Null and empty texts have the end
    id alone, and every row is a document of its own."""
    shared = docs.sparkSession.sparkContext.broadcast(Encoder(tokenizer))

    def run(batches: Iterator[pa.RecordBatch]):
        for batch in wordhash.text_batches(batches, "text"):
            rows, out = [], []
            for row, text in enumerate(batch["text"].to_pylist()):
                ids = shared.value.encode(text, end_id)
                ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
                rows += [row] * len(ends)
                out += [(i, begin, end - begin, ids[begin:end].tobytes()) for i, end in enumerate(ends) for begin in [max(0, end - capacity)]]
            piece, start, length, ids = zip(*out)
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(pa.array(rows)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                 pa.array(length, pa.int64()), pa.array(ids, pa.binary())], ["id", "piece", "start", "length", "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(run, f"id {kind}, piece int, start long, length long, ids binary").withColumnRenamed("id", id_col))


def place(items: DataFrame, capacity: int) -> DataFrame:
    """``items`` with ``sequence_id`` and ``offset``, packed by their ``length``.

    Lengths lie between 1 and ``capacity``. Sequences are filled from offset 0
    without gaps. All other columns are kept."""
    folder = scratch_path(items.sparkSession, "packing")
    rows = stored(items, f"{folder}/items").withColumn("stored row", F.monotonically_increasing_id())
    histogram = {r["length"]: r["count"] for r in rows.groupBy("length").count().collect()}
    shared, names = items.sparkSession.sparkContext.broadcast(plan(histogram, capacity)), items.columns

    def look_up(batches: Iterator[pa.RecordBatch]):
        found = shared.value
        for batch in batches:
            number, length = (batch[c].to_numpy() for c in ("packing number", "length"))
            run = np.searchsorted(found.first, number, "right") - 1
            full, within = np.divmod(number - found.first[run], found.times[run])
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in names), pa.array(found.sequence[run] + full), pa.array(found.offset[run] + within * length)],
                [*names, "sequence_id", "offset"])

    by_length = numbered(rows, [F.col("length"), F.col("stored row")], f"{folder}/by-length", "packing number")
    kinds = ", ".join(f"`{c}` {items.schema[c].dataType.simpleString()}" for c in names)
    return by_length.drop("stored row").mapInArrow(look_up, f"{kinds}, sequence_id long, offset long")


def sequences(placed: DataFrame) -> DataFrame:
    """``sequence_id, ids``: the packed sequences with their ids end to end."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return (placed.groupBy("sequence_id").agg(parts.alias("parts"))
            .select("sequence_id", F.aggregate("parts", F.lit(b""), lambda all_ids, part: F.concat(all_ids, part["ids"])).alias("ids")))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where every piece of the documents table lies in sequences of 1024 tokens,
    with a checksum of its ids. The tokenizer file defaults to
    ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    cut = pieces(read_parquet(spark, table_path(data_dir, "documents")), tokenizer, capacity=1024, end_id=2)
    return place(cut.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity=1024)
