"""Byte-level BPE encoding and decoding in batched numpy merge rounds.

A batch of texts is cut into words by the tokenizer's pattern. Words not met
before are encoded together: the symbols of all of them lie in one flat array,
each round looks up every adjacent pair by binary search among the sorted pair
keys, and merges each word's pair of lowest rank. Rounds go on with the words
that still have a pair to merge. Ids of known words are kept per worker, within
a fixed number of words. Words of over ``LONG_WORD`` bytes, such as encoded
files, would take many rounds; a heap of their pairs merges them one by one.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm import wordhash
from panelcast.sources.tables import read_parquet, table_path

#: How byte-level tokenizers of this family split text into words.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
KNOWN_WORDS = 1 << 18
LONG_WORD = 1000
UNRANKED = np.iinfo(np.int32).max


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file:
    itself where it is printable, else the next one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in printable)
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its length, end to end."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


class ByteBpe:
    """A byte-level BPE vocabulary read from the JSON text of a tokenizer file."""

    def __init__(self, spec: str):
        spec = json.loads(spec)
        vocab, byte_of = spec["model"]["vocab"], byte_characters()
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.size = max([*vocab.values(), *self.special.values()]) + 1
        self.of_byte = np.zeros(256, np.int64)
        content = [b""] * self.size
        for token, i in vocab.items():
            content[i] = bytes(byte_of[c] for c in token) if token not in self.special else token.encode()
            if len(token) == 1:
                self.of_byte[byte_of[token]] = i
        for token, i in self.special.items():
            content[i] = token.encode()
        self.bytes = np.frombuffer(b"".join(content), np.uint8)
        self.byte_count = np.array(list(map(len, content)), np.int64)
        self.byte_start = np.cumsum(self.byte_count) - self.byte_count
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        left, right, made = (np.array([vocab[t] for t in tokens], np.int64) for tokens in (
            [a for a, _ in merges], [b for _, b in merges], [a + b for a, b in merges]))
        rank, first_made = np.arange(len(merges)), np.full(self.size, -1)
        first_made[made[::-1]] = rank[::-1]
        if (np.maximum(first_made[left], first_made[right]) >= rank).any():
            raise ValueError("a merge uses a token that only a later merge makes")
        order = np.argsort(left * self.size + right)
        self.pairs, self.rank, self.made = (left * self.size + right)[order], rank[order].astype(np.int32), made
        self.rank_of: dict[int, int] = {}
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.count = np.empty(0, np.int32), np.empty(0, np.int64)

    def __getstate__(self):
        return self.__dict__ | {"rank_of": {}, "known": {}, "ids": np.empty(0, np.int32), "count": np.empty(0, np.int64)}

    def _merge_long(self, word: bytes) -> np.ndarray:
        """Ids of one word, whose symbols form a linked list."""
        self.rank_of = self.rank_of or dict(zip(self.pairs.tolist(), self.rank.tolist()))
        symbols, n = self.of_byte[np.frombuffer(word, np.uint8)].tolist(), len(word)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))

        def rank(at: int) -> int | None:
            return self.rank_of.get(symbols[at] * self.size + symbols[after[at]]) if after[at] < n else None

        waiting = [(r, at) for at in range(n) if (r := rank(at)) is not None]
        heapq.heapify(waiting)
        while waiting:
            best, at = heapq.heappop(waiting)
            if symbols[at] < 0 or rank(at) != best:
                continue  # One of the two has merged with another since.
            gone = after[at]
            symbols[at], symbols[gone], after[at] = int(self.made[best]), -1, after[gone]
            if after[at] < n:
                before[after[at]] = at
            for left in (before[at], at):
                if left >= 0 and (r := rank(left)) is not None:
                    heapq.heappush(waiting, (r, left))
        return np.array([s for s in symbols if s >= 0], np.int64)

    def _merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words end to end, and each word's number of ids."""
        raw = [w.encode("utf-8", "surrogatepass") for w in words]
        done_symbols, done_words = [], []
        for i in [i for i, w in enumerate(raw) if len(w) > LONG_WORD]:
            done_symbols.append(self._merge_long(raw[i]))
            done_words.append(np.full(len(done_symbols[-1]), i))
            raw[i] = b""
        symbols = self.of_byte[np.frombuffer(b"".join(raw), np.uint8)]
        word = np.repeat(np.arange(len(raw)), list(map(len, raw)))
        while len(symbols):
            key = symbols[:-1] * self.size + symbols[1:]
            at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
            rank = np.full(len(symbols), UNRANKED, np.int32)
            rank[:-1] = np.where((self.pairs[at] == key) & (word[1:] == word[:-1]), self.rank[at], UNRANKED)
            begins = np.flatnonzero(np.diff(word, prepend=-1))
            best = np.repeat(np.minimum.reduceat(rank, begins), np.diff(begins, append=len(word)))
            lasting = best < UNRANKED
            done_symbols.append(symbols[~lasting])
            done_words.append(word[~lasting])
            merge = (rank == best) & lasting
            # In a run of overlapping pairs, every second one merges.
            places = np.flatnonzero(merge)
            runs = np.diff(places, prepend=-2) > 1
            odd = (places - places[runs][np.cumsum(runs) - 1]) % 2 == 1
            merge[places[odd]] = False
            symbols = np.where(merge, self.made[np.where(merge, best, 0)], symbols)
            lasting[1:] &= ~merge[:-1]
            symbols, word = symbols[lasting], word[lasting]
        symbols, word = np.concatenate([[], *done_symbols]), np.concatenate([[], *done_words]).astype(np.int64)
        return symbols[np.argsort(word, kind="stable")].astype(np.int32), np.bincount(word, minlength=len(raw))

    def _split(self, text: str) -> list[str]:
        if not any(s in text for s in self.special):
            return WORDS.findall(text)
        parts = regex.split("(" + "|".join(map(regex.escape, self.special)) + ")", text)
        return [w for p in parts for w in ([p] if p in self.special else WORDS.findall(p))]

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and each text's number of ids."""
        split = [self._split(t) if t else [] for t in texts]
        words = [w for s in split for w in s]
        if len(self.known) > KNOWN_WORDS:
            self.forget()
        new = [w for w in dict.fromkeys(words) if w not in self.known]
        if new:
            ids, count = self._merge([w for w in new if w not in self.special])
            at = 0
            if self.special and any(w in self.special for w in new):
                starts, pieces, counts = np.cumsum(count) - count, [], []
                for w in new:
                    pieces.append([self.special[w]] if w in self.special else ids[starts[at]: starts[at] + count[at]])
                    counts.append(len(pieces[-1]))
                    at += w not in self.special
                ids, count = np.concatenate(pieces).astype(np.int32), np.array(counts)
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.ids, self.count = np.concatenate([self.ids, ids]), np.concatenate([self.count, count])
        number = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        starts = np.cumsum(self.count) - self.count
        total = np.concatenate([[0], np.cumsum(self.count[number])])
        ends = np.cumsum([0, *map(len, split)])
        return self.ids[ranges(starts[number], self.count[number])], np.diff(total[ends])

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """Texts of id lists that lie end to end; bytes that are not UTF-8
        become replacement characters."""
        data = self.bytes[ranges(self.byte_start[ids], self.byte_count[ids])].tobytes()
        ends = np.concatenate([[0], np.cumsum(self.byte_count[ids])])[np.concatenate([[0], np.cumsum(counts)])]
        return [data[a:b].decode("utf-8", "replace") for a, b in zip(ends[:-1], ends[1:])]


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def load(path: str) -> ByteBpe:
    with open(path, encoding="utf-8") as file:
        return ByteBpe(file.read())


def encode(docs: DataFrame, bpe: ByteBpe, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, ids`` with the ids of each whole text; null and empty texts have
    an empty list. Every row of ``docs`` gives one; other columns are not read."""
    shared = docs.sparkSession.sparkContext.broadcast(bpe)

    def run(batches: Iterator[pa.RecordBatch]):
        for batch in wordhash.text_batches(batches, "text", 2 << 20):
            ids, counts = shared.value.encode(batch["text"].to_pylist())
            lists = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32), pa.array(ids))
            yield pa.RecordBatch.from_arrays([batch[id_col], lists], [id_col, "ids"])

    source = docs.select(id_col, F.col(text_col).cast("string").alias("text"))
    return source.mapInArrow(run, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, ids array<int>")


def decode(encoded: DataFrame, bpe: ByteBpe, id_col: str = "doc_id") -> DataFrame:
    """``id, ids, text``: the text that each list of ids stands for; a null
    list gives an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(bpe)

    def run(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            for begin in range(0, batch.num_rows, 500):
                part = batch.slice(begin, 500)
                counts = part["ids"].value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                texts = shared.value.decode(part["ids"].flatten().to_numpy(zero_copy_only=False), counts)
                yield pa.RecordBatch.from_arrays([part[id_col], part["ids"], pa.array(texts, pa.string())],
                                                 [id_col, "ids", "text"])

    kind = encoded.schema[id_col].dataType.simpleString()
    return encoded.select(id_col, "ids").mapInArrow(run, f"`{id_col}` {kind}, ids array<int>, text string")


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Number of ids and digests of the ids and of the text decoded from them,
    per row of the documents table. The tokenizer file defaults to
    ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names."""
    bpe = load(tokenizer or default_tokenizer())
    both = decode(encode(read_parquet(spark, table_path(data_dir, "documents")), bpe), bpe)
    return both.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                       F.sha2(F.col("text"), 256).alias("decoded_sha256"))
