r"""Chat conversations as tokenised training text with a loss mask over the assistant's words.

Every turn is written as ``<|turn|>role<|text|>text<|end|>``.  Between ``<``
and ``|`` roles and texts get one more backslash, so none of them can contain
a mark, and taking it away restores them.  The three marks have token ids of
their own, right after the vocabulary.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barsmith.llm.tokenizing import encoder

TURN, TEXT, END = MARKS = "<|turn|>", "<|text|>", "<|end|>"
#: A longer conversation is written in several parts, cut between turns.
PART_CHARS = 1 << 20
SCHEMA = "conv_id long, part int, text string, ids binary, loss binary"
DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


@lru_cache(maxsize=2)
def token_bytes(tokenizer: str | None = None) -> np.ndarray:
    """How many bytes of text each token id stands for, marks included."""
    vocabulary = encoder(tokenizer).tokenizer.get_vocab()
    if strange := [t for t in encoder(tokenizer).added if not t.startswith("<|")]:
        raise ValueError(f"texts may contain the control strings {strange}")
    sizes = np.zeros(max(vocabulary.values()) + 1 + len(MARKS), np.int64)
    sizes[list(vocabulary.values())] = [len(t) for t in vocabulary]        # a byte-level vocabulary shows each byte as one character
    sizes[-len(MARKS):] = [len(m) for m in MARKS]
    return sizes


def render(turns: list[tuple[str, str]]) -> tuple[str, np.ndarray]:
    """The text of some turns, and the byte range of each assistant text in it."""
    pieces, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role)}{TEXT}", escape(text)
        start = at + len(head.encode())
        at = start + len(body.encode())
        if role == "assistant":
            spans.append((start, at))
        at += len(END)
        pieces += [head, body, END]
    return "".join(pieces), np.array(spans, np.int64).reshape(-1, 2)


def encode(text: str, tokenizer: str | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The token ids of a rendered text, and the byte offset at which each token ends."""
    sizes = token_bytes(tokenizer)
    mark_ids = {m: np.array([len(sizes) - len(MARKS) + i], "<u4").tobytes() for i, m in enumerate(MARKS)}
    pieces = re.split("(" + "|".join(map(re.escape, MARKS)) + ")", text)
    ids = encoder(tokenizer).encode(pieces[::2])
    joined = b"".join(x + mark_ids[m] for x, m in zip(ids, pieces[1::2])) + ids[-1]
    found = np.frombuffer(joined, "<u4")
    return found, np.cumsum(sizes[found])


def loss_mask(ends: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Which tokens lie inside the sorted byte ranges ``spans``, found by binary search."""
    starts = np.concatenate([[0], ends[:-1]])
    step = np.zeros(len(ends) + 1, np.int64)
    np.add.at(step, np.searchsorted(starts, spans[:, 0]), 1)
    np.add.at(step, np.searchsorted(ends, spans[:, 1], "right"), -1)
    return np.cumsum(step[:-1]) > 0


def format_conversations(turns: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Format ``turns`` (conv_id, turn, role, text): one row per conversation, or per part of a very long one.

    ``text`` is the rendered text, ``ids`` its tokens as little-endian unsigned
    32-bit integers, and ``loss`` has a byte 1 for each token of an assistant's text.

    A conversation's rows are taken by turn (nulls first), then role and text.
    Null roles and texts are empty, repeated rows are repeated turns, and rows
    without conv_id form one conversation.  Other columns are ignored.  A
    conversation streams through one task, which holds one part at a time.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, current, part = [], 0, None, 0

        def row() -> pa.RecordBatch:
            text, spans = render(held)
            ids, ends = encode(text, tokenizer)
            loss = loss_mask(ends, spans).astype(np.uint8).tobytes()
            return pa.RecordBatch.from_arrays([pa.array([current], pa.int64()), pa.array([part], pa.int32()), pa.array([text]),
                                               pa.array([ids.tobytes()], pa.binary()), pa.array([loss], pa.binary())],
                                              ["conv_id", "part", "text", "ids", "loss"])
        for batch in batches:
            for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if held and (conv_id != current or size > PART_CHARS):
                    yield row()
                    part = part + 1 if conv_id == current else 0
                    held, size = [], 0
                held.append((role or "", text or ""))
                size += len(held[-1][1])
                current = conv_id
        if held:
            yield row()

    order = ["conv_id", "turn", "role", "text"]
    return (turns.select(*order).repartition("conv_id").sortWithinPartitions(*order)
            .select(turns.conv_id.cast("long"), "role", "text").mapInArrow(write, SCHEMA))


def read_turns(text: str) -> list[tuple[str, str]]:
    """Role and text of every turn in a rendered text."""
    return [tuple(map(unescape, turn.removesuffix(END).split(TEXT))) for turn in text.split(TURN)[1:]]


def read_loss(text: str, ids: np.ndarray, loss: np.ndarray, tokenizer: str | None = None) -> list[str]:
    """The texts that the loss mask covers, one for each run of masked tokens."""
    ends = np.concatenate([[0], np.cumsum(token_bytes(tokenizer)[ids])])
    edges = np.flatnonzero(np.diff(loss.astype(np.int8), prepend=0, append=0)).reshape(-1, 2)
    data = text.encode()
    return [unescape(data[ends[a]:ends[b]].decode()) for a, b in edges]


def conversation_digests(formatted: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Read the rows of :func:`format_conversations` back: turns, text under the loss mask and their SHA-256 per conversation.

    ``formatted`` must still have the partitions and order in which it was made.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            done = []
            for r in batch.to_pylist():
                if r["part"] == 0:
                    done += [current] if current else []
                    current = [r["conv_id"], 0, sha256(), 0, sha256(), 0]
                turns = read_turns(r["text"])
                current[1] += len(turns)
                current[2].update("".join(f"{role}\n{text}\n" for role, text in turns).encode())
                learned = "".join(read_loss(r["text"], np.frombuffer(r["ids"], "<u4"), np.frombuffer(r["loss"], np.uint8), tokenizer))
                current[3] += len(learned)
                current[4].update(learned.encode())
                current[5] += len(r["text"])
            yield rows(done)
        yield rows([current] if current else [])

    def rows(done: list[list]) -> pa.RecordBatch:
        columns = list(zip(*((a, b, c.hexdigest(), d, e.hexdigest(), f) for a, b, c, d, e, f in done))) or [[]] * 6
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.string() if "sha" in n else pa.int64()) for c, n in zip(columns, names)], names)

    return formatted.mapInArrow(digest, DIGESTS)
