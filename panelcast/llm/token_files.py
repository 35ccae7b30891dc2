"""Token ids in binary shards with a minimal perfect hash index.

A shard is one row of a Parquet table: the raw ids of whole documents, end to
end and little-endian, in ascending order of document id, and an index over
them. The index places the shard's n keys in n slots without collisions. A slot
holds where the document's ids begin and a fingerprint of its key, so finding a
document takes one hash, one look at the fingerprint and one slice of the
payload, and a key that is not there is recognised.

Writing through Spark's Parquet writer gives atomic files on any store that
Spark can write to; a lost executor's shards are written again.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from panelcast.llm.wordhash import mix, text_batches
from panelcast.session import scratch_path
from panelcast.sources.tables import read_parquet, table_path

U64 = np.uint64
SHARDS = ("shard long, first_key long, last_key long, n_ids long, id_bytes int, keys array<long>, "
          "repeats array<int>, pilots binary, fingerprints binary, begins binary, payload binary")
#: Keys per pilot value. Fewer make the index larger and quicker to build.
GROUP = 4
KNOWN_WORDS = 1 << 20
#: Stands between words that are encoded together, and how many those are.
MARK, LINE = "\x1f", 20
#: Stands for a missing document id, below every real one.
NO_KEY = np.iinfo(np.int64).min


def key_hashes(keys: np.ndarray, repeats: np.ndarray) -> np.ndarray:
    """Hashes of document ids; the second, third... row of one id counts as a
    key of its own."""
    return mix(mix(keys.view(U64)) + repeats.astype(U64))


def _slots(hashes: np.ndarray, pilots: np.ndarray, n: int) -> np.ndarray:
    return (mix(hashes ^ mix(pilots.astype(U64) + U64(1))) >> U64(11)) % U64(n)


def build_hash(hashes: np.ndarray) -> np.ndarray:
    """Pilots that send n different hashes to n different slots.

    Groups of keys choose their pilot one after the other, largest first: the
    first value that sends all of the group's keys to free slots."""
    n = len(hashes)
    groups = -(-n // GROUP)
    group = (hashes % U64(groups)).astype(np.int64)
    order = np.argsort(group, kind="stable")
    sizes = np.bincount(group, minlength=groups)
    ends = np.cumsum(sizes)
    taken, pilots = np.zeros(n, bool), np.zeros(groups, np.uint32)
    tries = np.arange(256, dtype=U64)
    for g in np.argsort(-sizes, kind="stable"):
        own = hashes[order[ends[g] - sizes[g]: ends[g]]]
        if not len(own):
            break
        first = 0
        while True:
            slots = np.sort(_slots(own, (tries + U64(first))[:, None], n), axis=1)
            good = ~taken[slots].any(axis=1) & (slots[:, 1:] != slots[:, :-1]).all(axis=1)
            if good.any():
                pilots[g] = first + int(good.argmax())
                taken[slots[good.argmax()]] = True
                break
            first += len(tries)
    return pilots


def find(hashes: np.ndarray, pilots: np.ndarray, n: int) -> np.ndarray:
    """The slot of each hash among n; any slot for a hash that is not there."""
    return _slots(hashes, pilots[(hashes % U64(len(pilots))).astype(np.int64)], n).astype(np.int64)


def make_shard(number: int, keys: np.ndarray, repeats: np.ndarray, ids: list[bytes], id_bytes: int) -> dict:
    """The row for documents in order, whose ids are given as bytes."""
    hashes = key_hashes(keys, repeats)
    pilots = build_hash(hashes)
    slot = find(hashes, pilots, len(keys))
    ends = np.cumsum(list(map(len, ids))) // id_bytes
    begins, fingerprints = np.empty((len(keys), 2), "<u4"), np.empty(len(keys), "<u4")
    begins[slot] = np.stack([np.concatenate([[0], ends[:-1]]), ends], axis=1)
    fingerprints[slot] = hashes >> U64(32)
    return {"shard": number, "first_key": int(keys[0]), "last_key": int(keys[-1]), "n_ids": int(ends[-1]), "id_bytes": id_bytes,
            "keys": keys, "repeats": repeats, "pilots": pilots.astype("<u4").tobytes(),
            "fingerprints": fingerprints.tobytes(), "begins": begins.tobytes(), "payload": b"".join(ids)}


class Shard:
    """Keyed access to one stored shard."""

    def __init__(self, row: dict):
        self.ids = np.frombuffer(row["payload"], f"<u{row['id_bytes']}")
        self.pilots, self.fingerprints = (np.frombuffer(row[c], "<u4") for c in ("pilots", "fingerprints"))
        self.begins = np.frombuffer(row["begins"], "<u4").reshape(-1, 2)

    def places(self, keys: np.ndarray, repeats: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First id and the one after the last per key, and whether it is there."""
        hashes = key_hashes(keys, repeats)
        slot = find(hashes, self.pilots, len(self.fingerprints))
        return self.begins[slot].astype(np.int64), self.fingerprints[slot] == (hashes >> U64(32))


class WordTokenizer:
    """A tokenizer whose words never reach across a space or line feed, so each
    piece between them is encoded once and remembered as bytes."""

    def __init__(self, spec: str):
        self.spec, self.library = spec, Tokenizer.from_str(spec)
        self.library.no_truncation()
        self.library.no_padding()
        for probe in ("a b", "1 2", ". .", "a\nb"):
            apart = [i for p in probe.split() for i in self.library.encode(p, add_special_tokens=False).ids]
            if self.library.encode(probe, add_special_tokens=False).ids != apart:
                raise ValueError("this tokenizer's ids depend on the white space between words")
        self.id_bytes = 2 if self.library.get_vocab_size(with_added_tokens=True) <= 1 << 16 else 4
        self.mark = self.library.encode(MARK, add_special_tokens=False).ids
        self.known: dict[str, bytes] = {"": b""}

    def __reduce__(self):
        return WordTokenizer, (self.spec,)

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word. The library takes half as long for a few words in
        one text as for each alone, so they are joined with a mark after each and
        cut apart at its id. Where that id isn't found once per word, because a word
        holds it or the mark has none of its own, each word is encoded alone."""
        kind = f"<u{self.id_bytes}"
        lines = [f" {MARK} ".join(words[i: i + LINE]) + f" {MARK}" for i in range(0, len(words), LINE)]
        if len(self.mark) == 1 and "".join(lines).count(MARK) == len(words):
            found = self.library.encode_batch_fast(lines, add_special_tokens=False)
            ids = np.array([i for line in found for i in line.ids], kind)
            ends = np.flatnonzero(ids == self.mark[0])
            if len(ends) == len(words):
                data, size = ids.tobytes(), self.id_bytes
                begins = np.concatenate([[0], ends[:-1] + 1])
                return [data[a:b] for a, b in zip((begins * size).tolist(), (ends * size).tolist())]
        return [np.array(found.ids, kind).tobytes() for found in self.library.encode_batch_fast(words, add_special_tokens=False)]

    def encode(self, texts: list[str | None], end_id: int) -> list[bytes]:
        split = [(t or "").replace("\n", " ").split(" ") for t in texts]
        new = set().union(*split).difference(self.known)
        if len(self.known) + len(new) > KNOWN_WORDS:
            self.known = {"": b""}
            new = set().union(*split)
        words = list(new)
        for i in range(0, len(words), 5000):
            part = words[i: i + 5000]
            self.known.update(zip(part, self._encode_words(part)))
        end = np.array([end_id], f"<u{self.id_bytes}").tobytes()
        return [b"".join(map(self.known.__getitem__, s)) + end for s in split]


def write_shards(docs: DataFrame, folder: str, tokenizer: str, end_id: int, id_col: str = "doc_id",
                 text_col: str = "text", text_bytes: int = 4 << 20) -> DataFrame:
    """Encode whole texts, write them to ``folder`` and return the stored shards.

    ``tokenizer`` is the path of a file of the tokenizers library. Null and
    empty texts have the end id alone. Rows are in ascending order of id, those
    without an id first; rows that share an id are in the order of their texts.
    A shard takes about ``text_bytes`` of text, or one longer document."""
    with open(tokenizer, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(WordTokenizer(file.read()))

    def write(batches: Iterator[pa.RecordBatch]):
        number, last, repeat = TaskContext.get().partitionId() << 32, None, 0
        for batch in text_batches(batches, "text", text_bytes):
            keys, repeats = batch["id"].to_numpy(), []
            for key in keys.tolist():
                repeat = repeat + 1 if key == last else 0
                last = key
                repeats.append(repeat)
            ids = shared.value.encode(batch["text"].to_pylist(), end_id)
            row = make_shard(number, keys, np.array(repeats, np.int32), ids, shared.value.id_bytes)
            yield pa.RecordBatch.from_pylist([row], schema)
            number += 1

    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64()),
             "array<int>": pa.list_(pa.int32())}
    schema = pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in SHARDS.split(", "))])
    source = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_KEY)).alias("id"),
                         F.col(text_col).cast("string").alias("text"))
    ordered = source.repartitionByRange("id").sortWithinPartitions("id", "text")
    ordered.mapInArrow(write, SHARDS).write.parquet(folder)
    return docs.sparkSession.read.schema(SHARDS).parquet(folder)


def fetch(shards: DataFrame, keys: list[int]) -> DataFrame:
    """``id, ids`` of the named documents that are stored. Only shards whose
    range of ids holds one of the keys are read."""
    wanted = np.unique(np.array(keys, np.int64))
    around = [(F.col("first_key") <= int(k)) & (F.col("last_key") >= int(k)) for k in wanted]
    near = F.lit(False)
    for condition in around:
        near |= condition

    def read(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            for row in batch.to_pylist():
                shard, repeats = Shard(row), np.zeros(len(wanted), np.int32)
                places, there = shard.places(wanted, repeats)
                yield pa.RecordBatch.from_pydict(
                    {"id": wanted[there], "ids": [shard.ids[a:b].astype(np.int64) for a, b in places[there]]},
                    pa.schema([("id", pa.int64()), ("ids", pa.list_(pa.int64()))]))

    return shards.filter(near).mapInArrow(read, "id long, ids array<long>")


def read_back(shards: DataFrame) -> DataFrame:
    """``id, start, n_tokens, ids_crc32`` of every stored document, each found
    through its shard's index. ``start`` counts the ids of all documents before
    it, the checksum is over ids of 32 bits each."""

    def read(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch[c][i].as_py() for c in ("id_bytes", "pilots", "fingerprints", "begins", "payload")}
                keys, repeats = (batch[c][i].values.to_numpy() for c in ("keys", "repeats"))
                shard = Shard(row)
                places, there = shard.places(keys, repeats)
                if not there.all():
                    raise ValueError(f"shard {batch['shard'][i]} does not hold all of its documents")
                wide = shard.ids.astype("<u4")
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(keys), batch["shard"][i].as_py())), pa.array(keys, mask=keys == NO_KEY),
                     pa.array(places[:, 0]), pa.array(places[:, 1] - places[:, 0]),
                     pa.array([zlib.crc32(wide[a:b]) for a, b in places], pa.int64())],
                    ["shard", "id", "begin", "n_tokens", "ids_crc32"])

    # One small row per shard, so this window stays small.
    before = F.sum("n_ids").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    offsets = shards.select("shard", F.coalesce(before, F.lit(0)).alias("before"))
    found = shards.drop("first_key", "last_key", "n_ids").mapInArrow(
        read, "shard long, id long, begin long, n_tokens long, ids_crc32 long")
    return found.join(offsets, "shard").select(
        "id", (F.col("before") + F.col("begin")).alias("start"), "n_tokens", "ids_crc32")


def stored_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write the documents table as token files and list what they hold. The
    tokenizer file defaults to ``word_bpe_49k.json`` in the folder that
    TOKENIZER_DIR names."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = read_parquet(spark, table_path(data_dir, "documents"))
    shards = write_shards(docs, scratch_path(spark, "token-files"), tokenizer, end_id=1)
    return read_back(shards).withColumnRenamed("id", "doc_id")
