"""Format conversations for training, with a loss mask on what the assistant says.

A conversation becomes one string, in which control strings open and close each turn, and
is encoded once.  The tokenizer reports where each token stands in the string, so a binary
search over the sorted tokens finds those of each assistant text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.processors import ByteLevel

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
SPOKEN = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.S)


def escape(text: str) -> str:
    """Puts a backslash into each ``<|``, and one more where there are some, so none is a control string."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


@cache
def load_tokenizer(model: str) -> Tokenizer:
    """A byte-level tokenizer, from its file's text, that knows the control strings and reports unshortened offsets."""
    tokenizer = Tokenizer.from_str(model)
    tokenizer.add_special_tokens([TURN, TEXT, END])
    tokenizer.post_processor = ByteLevel(trim_offsets=False)
    return tokenizer


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The conversation as one string, and the (start, end) of each assistant text in it."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role)}{TEXT}", escape(text)
        if role == "assistant":
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += head, body, END
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


def mask_tokens(offsets: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """Whether each token starts within a span; both are sorted."""
    mask = np.zeros(len(offsets), bool)
    for first, last in np.searchsorted(offsets, np.array(spans, np.int64).reshape(-1, 2)):
        mask[first:last] = True
    return mask


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) of each turn of a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in SPOKEN.findall(formatted)]


def read_masked(tokenizer: Tokenizer, ids: list[int], mask: list[bool]) -> list[str]:
    """The texts under the mask, one for each run of tokens."""
    runs = groupby(zip(ids, mask, strict=True), key=lambda x: x[1])
    return [unescape(tokenizer.decode([i for i, _ in run], skip_special_tokens=False)) for on, run in runs if on]


def format_conversations(turns: DataFrame, tokenizer: str) -> DataFrame:
    """One row for each ``conv_id``: ``formatted``, ``input_ids`` and ``loss_mask``.

    ``turns`` has conv_id, turn, role and text; ``tokenizer`` is the path of a byte-level
    tokenizer's file.  Turns are ordered by ``turn`` (null first), then role and text;
    repeated rows are all kept.  Null texts and roles count as empty, and rows with a null
    conv_id are one conversation.  A whole conversation passes through one task.
    """
    with open(tokenizer, encoding="utf-8") as file:
        model = file.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_tokenizer(model)
        for batch in batches:
            for i, said in enumerate(batch.column(1)):
                text, spans = render([(t["role"] or "", t["text"] or "") for t in said.as_py()])
                encoded = encoder.encode(text, add_special_tokens=False)
                mask = mask_tokens(np.fromiter((a for a, _ in encoded.offsets), np.int64, len(encoded.ids)), spans)
                columns = [batch.column(0).slice(i, 1), pa.array([text]), pa.array([encoded.ids], pa.list_(pa.int32())), pa.array([mask], pa.list_(pa.bool_()))]
                yield pa.RecordBatch.from_arrays(columns, ["conv_id", "formatted", "input_ids", "loss_mask"])

    said = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    return said.mapInArrow(encode, f"conv_id {dict(turns.dtypes)['conv_id']}, formatted string, input_ids array<int>, loss_mask array<boolean>")
