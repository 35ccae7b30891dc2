"""Chat formatting: typed message parts become one text with placeholders.

A turn is a role and a list of parts: text, image, audio or document. A
visitor goes through the parts in order. Text is escaped and written out; any
other part becomes a numbered placeholder, an attachment that the placeholder
refers to, and the number of tokens that a model will put in its place.

Turns look like ``<turn user>...</turn>`` and a line feed. Within texts and
roles a backslash precedes every ``<``, ``>`` and backslash, so no text can end
its turn or open another, and the original reads back exactly.

The loss mask covers what a model learns to write: assistants' content.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import Any

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PART = "struct<type:string,text:string,uri:string,width:int,height:int,seconds:double,pages:int>"
FORMATTED = ("conv_id long, turn long, formatted string, loss_start long, loss_end long, tokens long, "
             "attachments array<struct<number:int,type:string,uri:string,tokens:bigint>>")
SPECIAL = regex.compile(r"[\\<>]")
ESCAPED = regex.compile(r"\\(.)", regex.DOTALL)
TURN = regex.compile(r"<turn ((?:[^\\<>]|\\.)*+)>((?:[^\\<>]|\\.|<\w+ \d+>)*+)</turn>\n", regex.DOTALL)


def escape(text: str | None) -> str:
    return SPECIAL.sub(r"\\\g<0>", text or "")


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1", text)


class Flattener:
    """Visits the parts of a turn. Token counts of attachments are those of a
    model with square image tiles, a fixed audio rate and fixed page size."""

    def __init__(self, tile: int = 28, audio_tokens_per_second: float = 25, tokens_per_page: int = 1024):
        self.tile, self.audio_rate, self.page_tokens = tile, audio_tokens_per_second, tokens_per_page

    def turn(self, parts: list[dict[str, Any] | None] | None) -> tuple[str, list[dict[str, Any]]]:
        """The content with its placeholders, and the attachments in order.
        Missing parts are passed over; an unknown type is an error."""
        content, attachments = [], []
        for part in parts or []:
            if part is None:
                continue
            if part["type"] == "text":
                content.append(escape(part["text"]))
                continue
            tokens = getattr(self, f"visit_{part['type']}", self.unknown)(part)
            attachments.append({"number": len(attachments), "type": part["type"], "uri": part["uri"], "tokens": tokens})
            content.append(f"<{part['type']} {attachments[-1]['number']}>")
        return "".join(content), attachments

    def unknown(self, part: dict[str, Any]) -> int:
        raise ValueError(f"a message part has the unknown type {part['type']!r}")

    def visit_image(self, part: dict[str, Any]) -> int:
        return -(-(part["width"] or 0) // self.tile) * -(-(part["height"] or 0) // self.tile)

    def visit_audio(self, part: dict[str, Any]) -> int:
        return int((part["seconds"] or 0) * self.audio_rate + 0.5)

    def visit_document(self, part: dict[str, Any]) -> int:
        return (part["pages"] or 0) * self.page_tokens


def format_turns(turns: DataFrame, flattener: Flattener | None = None) -> DataFrame:
    """One formatted turn per row of ``conv_id, turn, role, parts``.

    ``loss_start`` and ``loss_end`` are character positions within the turn,
    equal where nothing is learnt; ``tokens`` sums its attachments' tokens. A
    conversation is its turns in order, end to end. A null role is empty. No
    turn needs another, so nothing is shuffled and no conversation is too long."""
    flattener = flattener or Flattener()

    def run(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                content, attachments = flattener.turn(row["parts"])
                head = f"<turn {escape(row['role'])}>"
                learnt = len(content) if row["role"] == "assistant" else 0
                rows.append({"conv_id": row["conv_id"], "turn": row["turn"], "formatted": f"{head}{content}</turn>\n",
                             "loss_start": len(head), "loss_end": len(head) + learnt,
                             "tokens": sum(a["tokens"] for a in attachments), "attachments": attachments})
            attachment = pa.struct([("number", pa.int32()), ("type", pa.string()), ("uri", pa.string()), ("tokens", pa.int64())])
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.list_(attachment)]
            yield pa.RecordBatch.from_pylist(rows, pa.schema(list(zip((c.split()[0] for c in FORMATTED.split(", ")), kinds))))

    source = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.col("role").cast("string"), "parts")
    return source.mapInArrow(run, FORMATTED)


def text_turns(messages: DataFrame) -> DataFrame:
    """Turns whose only part is a text, from ``conv_id, turn, role, text``."""
    part = F.struct(F.lit("text").alias("type"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
                    *(F.lit(None).alias(c) for c in ("uri", "width", "height", "seconds", "pages"))).cast(PART)
    return messages.select("conv_id", "turn", "role", F.array(part).alias("parts"))


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and content, placeholders included, of one formatted turn."""
    match = TURN.fullmatch(formatted)
    if not match:
        raise ValueError("this is not one formatted turn")
    return unescape(match[1]), unescape(match[2])


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What each conversation says, read back from its formatted turns.

    ``turns_sha256`` is over role, line feed, content, line feed of each turn,
    ``loss_sha256`` over all text under the loss mask. Turns are read in order
    as a stream, so the longest conversation takes no more memory than a batch.
    Turns with the same number are in the order of their text."""

    def run(batches: Iterator[pa.RecordBatch]):
        current, out = None, []

        def close():
            if current:
                conv_id, turns, digest, loss_chars, loss, chars = current
                out.append((conv_id, turns, digest.hexdigest(), loss_chars, loss.hexdigest(), chars))

        for batch in batches:
            for conv_id, text, start, end in zip(*(batch[c].to_pylist() for c in ("conv_id", "formatted", "loss_start", "loss_end"))):
                if not current or current[0] != conv_id:
                    close()
                    current = [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, content = read_turn(text)
                learnt = unescape(text[start:end])
                current[1] += 1
                current[2].update(f"{role}\n{content}\n".encode())
                current[3] += len(learnt)
                current[4].update(learnt.encode())
                current[5] += len(text)
            yield _digest_batch(out)
            out = []
        close()
        yield _digest_batch(out)

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
    return ordered.select("conv_id", "formatted", "loss_start", "loss_end").mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def _digest_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names)
