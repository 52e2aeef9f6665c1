"""Chat conversations as training text: one string per conversation, its tokens and their loss mask.

A turn is written as `<|im_start|>role<|im_sep|>text<|im_end|>`. The three control strings are
single tokens, so a token never spans a turn's text and its frame. Inside roles and texts, every
`<` that is followed by any number of backslashes and a `|` gets one backslash more, which keeps
control strings out of them and can be undone exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
_TURN = re.compile(re.escape(START) + "(.*?)" + re.escape(SEPARATOR) + "(.*?)" + re.escape(END), re.S)
FORMATTED = (
    "conv_id long, text string, token_ids array<int>, token_starts array<int>, token_ends array<int>, loss_mask array<boolean>"
)


def escape(text: str) -> str:
    """Keep control strings out of a text."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    """Undo `escape`."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def loss_text(formatted: str, starts: np.ndarray, ends: np.ndarray, mask: np.ndarray) -> str:
    """The text under the loss mask, unescaped: spans of masked tokens, each character once."""
    starts, ends = starts[mask], ends[mask]
    if not len(starts):
        return ""
    reached = np.maximum.accumulate(ends)
    new = np.flatnonzero(np.concatenate(([True], starts[1:] > reached[:-1])))
    stops = reached[np.append(new[1:], len(starts)) - 1]
    return "".join(unescape(formatted[a:b]) for a, b in zip(starts[new].tolist(), stops.tolist()))


def _format(turns: list[dict], tokenizer: Tokenizer) -> tuple:
    parts, spans, at = [], [], 0
    for turn in turns:
        head = START + escape(turn["role"] or "") + SEPARATOR
        text = escape(turn["text"] or "")
        if turn["role"] == "assistant" and text:
            spans.append((at + len(head), at + len(head) + len(text)))
        parts += (head, text, END)
        at += len(head) + len(text) + len(END)
    formatted = "".join(parts)
    encoded = tokenizer.encode(formatted, add_special_tokens=False)
    offsets = np.array(encoded.offsets, np.int32).reshape(-1, 2)
    bounds = np.array(spans, np.int32).reshape(-1, 2)
    span = np.searchsorted(bounds[:, 1], offsets[:, 0], "right")
    mask = span < len(bounds)
    mask[mask] = bounds[span[mask], 0] < offsets[mask, 1]
    return formatted, np.array(encoded.ids, np.int32), offsets[:, 0], offsets[:, 1], mask


def format_conversations(conversations: DataFrame, tokenizer_json: str) -> DataFrame:
    """Format, encode and mask whole conversations; the loss covers the texts of assistant turns.

    `conversations` has conv_id, turn, role and text; `tokenizer_json` is the content of a tokenizer's
    file. Rows are ordered by turn, null turns first, then by role and text, so ties and repeated rows
    have one order. Null roles and texts are empty. Rows with a null conv_id form one conversation.
    A conversation is one training example, so its rows meet in one task.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.add_special_tokens([AddedToken(x, normalized=False) for x in (START, SEPARATOR, END)])
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                rows = [_format(turns, tokenizer) for turns in part.column("turns").to_pylist()]
                names = ["conv_id", "text", "token_ids", "token_starts", "token_ends", "loss_mask"]
                yield pa.RecordBatch.from_arrays([part.column("conv_id"), *(pa.array(column) for column in zip(*rows))], names)

    turns = conversations.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(
        F.array_sort(F.collect_list(F.struct(F.col("turn").cast("long"), "role", "text"))).alias("turns")
    )
    return turns.mapInArrow(run, FORMATTED)


def read_back(formatted: DataFrame) -> DataFrame:
    """What a formatted table holds, read from the table alone: its turns as an array and the text under the loss mask."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns, losses = [], []
            for row in range(batch.num_rows):
                text = batch.column("text")[row].as_py()
                starts, ends, mask = (
                    batch.column(name)[row].values.to_numpy(zero_copy_only=False) for name in ("token_starts", "token_ends", "loss_mask")
                )
                turns.append([{"role": role, "text": said} for role, said in read_turns(text)])
                losses.append(loss_text(text, starts, ends, mask.astype(bool)))
            kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), batch.column("text"), pa.array(turns, kind), pa.array(losses, pa.string())],
                ["conv_id", "text", "turns", "loss_text"],
            )

    return formatted.mapInArrow(run, "conv_id long, text string, turns array<struct<role: string, text: string>>, loss_text string")
