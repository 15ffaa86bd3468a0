"""Chat formatting with loss masks that line up with token borders.

A conversation is rendered whole, each turn as ``<|turn|>role<|text|>text<|end|>``, and encoded once
with offsets. The control strings are single tokens of their own, so no token reaches across a
border. The spans of the assistant's texts are then intersected with the tokens' offsets by binary
search: the tokens inside carry the loss.

Inside roles and texts every ``<|`` is written ``<||``. No control string can then occur there, and
``unescape`` gives back exactly what was said.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
VOCABULARY = "byte_bpe_50k.json"
#: Characters rendered and encoded at once. Longer conversations continue in further parts, cut
#: between turns, where the control strings keep the ids the same as in one go.
PART = 2_000_000


def escape(text: str) -> str:
    return text.replace("<|", "<||")


def unescape(text: str) -> str:
    return text.replace("<||", "<|")


@lru_cache(maxsize=2)
def chat_tokenizer(path: str):
    from tokenizers import AddedToken, Tokenizer, processors

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    t = Tokenizer.from_file(path)
    t.add_special_tokens([AddedToken(c, normalized=False) for c in (TURN, TEXT, END)])
    t.post_processor = processors.ByteLevel(trim_offsets=False)
    return t


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted turns (role, text), and the spans of what assistants say, in order."""
    out, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role)}{TEXT}", escape(text)
        if role == "assistant" and body:
            spans.append((at + len(head), at + len(head) + len(body)))
        out += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(out), spans


def encode(formatted: str, spans: list[tuple[int, int]], path: str) -> tuple[np.ndarray, np.ndarray]:
    """Token ids, and for each whether it lies in one of the sorted ``spans``."""
    found = chat_tokenizer(path).encode(formatted, add_special_tokens=False)
    starts = np.fromiter((s for s, _ in found.offsets), dtype=np.int64, count=len(found.ids))
    mask = np.zeros(len(starts), dtype=np.int8)
    for first, stop in np.searchsorted(starts, np.array(spans, dtype=np.int64).reshape(-1, 2)):
        mask[first:stop] = 1
    return np.array(found.ids, dtype=np.int32), mask


def _parts(turns: Iterator[tuple[str, str]]) -> Iterator[list[tuple[str, str]]]:
    part, size = [], 0
    for turn in turns:
        part.append(turn)
        size += len(turn[1])
        if size > PART:
            yield part
            part, size = [], 0
    if part:
        yield part


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            yield from zip(*(c.to_pylist() for c in batch.slice(at, 1000).columns))


def format_conversations(turns: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``turns`` (conv_id, turn, role, text) as training examples.

    Returns conv_id, part, formatted, ids and loss_mask (1 where a token carries the loss), with
    one part for all but extremely long conversations. Turns follow their number; equal numbers
    follow role and text, and repeated rows stay repeated. Null roles and texts count as empty,
    rows without a conv_id form one conversation, and an empty table gives no rows.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    schema = pa.schema([("conv_id", pa.int64()), ("part", pa.int32()), ("formatted", pa.string()),
                        ("ids", pa.list_(pa.int32())), ("loss_mask", pa.list_(pa.int8()))])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conv, rows in groupby(_rows(batches), key=lambda r: r[0]):
            for part, said in enumerate(_parts((role, text) for _, _, role, text in rows)):
                formatted, spans = render(said)
                ids, mask = encode(formatted, spans, path)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([v], f.type) for v, f in zip((conv, part, formatted, ids, mask), schema)], schema=schema)

    said = turns.select(F.col("conv_id").cast("long"), "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    return said.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(
        work, "conv_id long, part int, formatted string, ids array<int>, loss_mask array<tinyint>")


def read_back(formatted: str) -> list[tuple[str, str]]:
    """The turns (role, text) of a rendered conversation."""
    turns = (t.removesuffix(END).split(TEXT) for t in formatted.split(TURN)[1:])
    return [(unescape(role), unescape(text)) for role, text in turns]


def loss_texts(ids: list[int], mask: list[int], path: str) -> list[str]:
    """What the tokens under the mask say, run by run."""
    runs = [[i for i, _ in run] for on, run in groupby(zip(ids, mask), key=lambda x: x[1]) if on]
    return [unescape(t) for t in chat_tokenizer(path).decode_batch(runs, skip_special_tokens=False)]


def digests(examples: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Per conversation, checksums of the turns and of the text under the loss mask, both read back
    from ``format_conversations``' output. Parts are taken one after the other."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conv, parts in groupby(_rows(batches), key=lambda r: r[0]):
            said, lost, n, loss_chars, chars = sha256(), sha256(), 0, 0, 0
            for _, _, formatted, ids, mask in parts:
                chars += len(formatted)
                for role, text in read_back(formatted):
                    n += 1
                    said.update(f"{role}\n{text}\n".encode())
                for text in loss_texts(ids, mask, path):
                    loss_chars += len(text)
                    lost.update(text.encode())
            row = (conv, n, said.hexdigest(), loss_chars, lost.hexdigest(), chars)
            yield pa.RecordBatch.from_pylist([dict(zip(names, row))])

    return examples.repartition("conv_id").sortWithinPartitions("conv_id", "part").mapInArrow(
        summed, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                "formatted_chars long")
