"""Conversations as token sequences with a loss mask, and back.

A turn is `<turn>` role `<says>` text `</turn>`. The three marks are single reserved token
ids that ordinary text never encodes to. Where role or text contain a mark's string, a
backslash before it tells both readers of ids and readers of the rendered string that it is
content; taking one backslash away restores the original. A text that ends in a backslash gets
a bar behind it, so that the end mark isn't taken for content.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MARKS = ("<turn>", "<says>", "</turn>")
_MARK = "|".join(map(re.escape, MARKS))
_PLAIN, _ESCAPED = re.compile(rf"(\\*(?:{_MARK}))"), re.compile(rf"\\(\\*(?:{_MARK}))")
#: A backslash at the end would seem to belong to the mark that follows.
_OPEN_END, _CLOSED_END = re.compile(r"(\\\|*)\Z"), re.compile(r"(\\\|*)\|\Z")


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def escape(text: str) -> str:
    return _OPEN_END.sub(r"\1|", _PLAIN.sub(r"\\\1", text))


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", _CLOSED_END.sub(r"\1", text))


class ChatTemplate:
    """Encodes turns with a byte-level vocabulary; the ids above it mark turns."""

    def __init__(self, ranks: dict[bytes, int]):
        first = max(ranks.values()) + 1
        self.turn, self.says, self.end = range(first, first + len(MARKS))
        self.strings = dict(zip((self.turn, self.says, self.end), MARKS, strict=True))
        self.coder = tiktoken.Encoding("chat", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        return self.coder.encode_ordinary(escape(text))

    def turn_ids(self, role: str, text: str, trained: bool) -> tuple[list[int], list[int]]:
        """Ids of one turn and its steps into (+1) and out of (-1) the loss mask."""
        head, body = [self.turn, *self.encode(role), self.says], self.encode(text)
        ids = [*head, *body, self.end]
        steps = [0] * len(ids)
        if trained and body:
            steps[len(head)], steps[-1] = 1, -1
        return ids, steps

    def decode(self, ids: np.ndarray) -> str:
        return unescape(self.coder.decode(ids.tolist(), errors="strict"))

    def read_turns(self, ids: np.ndarray) -> list[tuple[str, str]]:
        starts, says, ends = (np.flatnonzero(ids == x) for x in (self.turn, self.says, self.end))
        return [(self.decode(ids[a + 1 : b]), self.decode(ids[b + 1 : c])) for a, b, c in zip(starts, says, ends, strict=True)]

    def read_masked(self, ids: np.ndarray, mask: np.ndarray) -> str:
        """The text under the loss mask, run by run, without escapes."""
        edges = np.diff(np.concatenate([[0], mask.astype(np.int8), [0]]))
        return "".join(self.decode(ids[a:b]) for a, b in zip(np.flatnonzero(edges == 1), np.flatnonzero(edges == -1), strict=True))

    def render(self, ids: np.ndarray) -> str:
        """The formatted conversation as one string, marks included."""
        at = np.flatnonzero(ids >= self.turn)
        parts, last = [], 0
        for k in at.tolist():
            parts += [self.coder.decode(ids[last:k].tolist()), self.strings[int(ids[k])]]
            last = k + 1
        return "".join(parts)


@functools.lru_cache(2)
def load_template(vocabulary: bytes) -> ChatTemplate:
    return ChatTemplate({base64.b64decode(a): int(b) for a, b in map(bytes.split, vocabulary.splitlines())})


def format_conversations(turns: DataFrame, vocabulary_path: str | None = None, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: `conv_id`, `ids array<int>` and `loss_mask array<boolean>`.

    `turns` has conv_id, turn, role and text; other columns are ignored. Rows are put in the
    order of turn, then role, then text; repeated rows stay. A null role or text is empty, and
    a null conv_id is a conversation of its own. The mask covers the texts of `trained_role`.

    Turns are encoded where they lie, before the shuffle that brings a conversation together;
    the mask is the running sum of each turn's steps. A conversation is one training example
    and so must fit into one row.
    """
    with open(vocabulary_path or default_vocabulary(), "rb") as f:
        vocabulary = turns.sparkSession.sparkContext.broadcast(f.read())
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        template = load_template(vocabulary.value)
        for batch in batches:
            for k in range(0, len(batch), 1000):
                part = batch.slice(k, 1000)
                coded = [template.turn_ids(role, text, role == trained_role) for role, text in zip(part.column("role").to_pylist(), part.column("text").to_pylist(), strict=True)]
                ids, steps = zip(*coded, strict=True)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(ids, pa.list_(pa.int32())), pa.array(steps, pa.list_(pa.int8()))], [*part.schema.names, "ids", "steps"])

    schema = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in rows.schema)}, ids array<int>, steps array<tinyint>"
    parts = rows.mapInArrow(encode, schema)
    joined = parts.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text", "ids", "steps"))).alias("turns"))
    whole = joined.select("conv_id", F.flatten("turns.ids").alias("ids"), F.flatten("turns.steps").alias("steps"))

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            steps = batch.column("steps")
            running = np.cumsum(steps.flatten().to_numpy(zero_copy_only=False), dtype=np.int64)  # every conversation's steps add up to 0
            offsets = pa.array(np.concatenate([[0], np.cumsum(steps.value_lengths().to_numpy(zero_copy_only=False))]), pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("ids"), pa.ListArray.from_arrays(offsets, pa.array(running > 0))], ["conv_id", "ids", "loss_mask"])

    kind = turns.schema["conv_id"].dataType.simpleString()
    return whole.mapInArrow(mask, f"conv_id {kind}, ids array<int>, loss_mask array<boolean>")


def read_back(formatted: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """Turns, loss text and rendered string of formatted conversations, from their ids alone."""
    with open(vocabulary_path or default_vocabulary(), "rb") as f:
        vocabulary = formatted.sparkSession.sparkContext.broadcast(f.read())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        template = load_template(vocabulary.value)
        names = ["conv_id", "turns", "loss_text", "formatted"]
        for batch in batches:
            for k in range(len(batch)):
                ids = np.asarray(batch.column("ids")[k].values)
                turns = [{"role": role, "text": text} for role, text in template.read_turns(ids)]
                loss = template.read_masked(ids, np.asarray(batch.column("loss_mask")[k].values.to_numpy(zero_copy_only=False)))
                arrays = [batch.column("conv_id").slice(k, 1), pa.array([turns], pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))), pa.array([loss]), pa.array([template.render(ids)])]
                yield pa.RecordBatch.from_arrays(arrays, names)

    kind = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.select("conv_id", "ids", "loss_mask").mapInArrow(read, f"conv_id {kind}, turns array<struct<role:string,text:string>>, loss_text string, formatted string")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back and digest what was read."""
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_back(format_conversations(turns)).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.char_length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
