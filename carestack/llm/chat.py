r"""Chat formatting by token-level assembly.

A conversation becomes one training sequence:

    <|im_start|>role\ntext<|im_end|>\n    for every turn

Role and text are encoded as segments of their own and the turn marks are
spliced in as reserved ids, which no text can produce: the tokenizer is told to
read its special strings in a text as ordinary characters. The loss mask covers
the text tokens of the answering role. It is a prefix sum over +1 where such a
text begins and -1 where it ends, so it always lines up with the ids.

The same template may be printed as a string. So that a text which contains a
mark can't forge a turn there, ``<|`` inside a text gets a backslash between its
two characters (``<\|`` gets a second one, and so on), and a line break in a
role is written ``\n``. Both are undone exactly by ``turns``.

Defined results: null roles and texts count as empty; turns are ordered by turn
number (null first), then role, then text, and repeated rows are turns like
others; an empty table gives no sequences. A conversation is one row, so it has
to fit into a task's memory.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from carestack.llm.tables import whole_text

START, END = "<|im_start|>", "<|im_end|>"
ANSWERING_ROLE = "assistant"
SEQUENCE = "input_ids array<int>, loss_mask array<boolean>, formatted string"
# Conversations handed to a Python worker at once are small batches of long rows.
ROWS_AT_ONCE = 256


def escape_text(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape_text(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def escape_role(role: str) -> str:
    return escape_text(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape_text(role))


class ChatTemplate:
    """Assembles and reads sequences with a byte-level tokenizer, given as the
    JSON text of its file, plus two ids above its vocabulary for the marks."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        self.start = self.tokenizer.get_vocab_size()
        self.end = self.start + 1

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def assemble(self, turns: Iterable[tuple[str, str]]) -> tuple[np.ndarray, np.ndarray, str]:
        """The ids, the loss mask and the printed form of (role, text) turns."""
        turns = list(turns)
        heads = [escape_role(role) + "\n" for role, _ in turns]
        bodies = [escape_text(text) for _, text in turns]
        ids: list[int] = []
        opens, closes = [], []
        encoded = self.encode([*heads, *bodies, "\n"])
        for k, (role, _) in enumerate(turns):
            ids += [self.start, *encoded[k]]
            if role == ANSWERING_ROLE:
                opens.append(len(ids))
                closes.append(len(ids) + len(encoded[len(turns) + k]))
            ids += [*encoded[len(turns) + k], self.end, *encoded[-1]]
        steps = np.zeros(len(ids) + 1, np.int32)
        np.add.at(steps, opens, 1)
        np.add.at(steps, closes, -1)
        text = "".join(f"{START}{head}{body}{END}\n" for head, body in zip(heads, bodies))
        return np.array(ids, np.int32), np.cumsum(steps)[:-1] > 0, text

    def turns(self, ids: np.ndarray, mask: np.ndarray) -> tuple[list[tuple[str, str]], str]:
        """What a sequence says: its (role, text) turns and, separately, all
        text under the loss mask."""
        starts, ends = np.flatnonzero(ids == self.start), np.flatnonzero(ids == self.end)
        edges = np.flatnonzero(np.diff(np.concatenate([[False], mask, [False]]).astype(np.int8)))
        parts = [ids[a + 1 : b].tolist() for a, b in zip(starts, ends)]
        parts += [ids[a:b].tolist() for a, b in zip(edges[::2], edges[1::2])]
        texts = self.tokenizer.decode_batch(parts, skip_special_tokens=False)
        said = [t.split("\n", 1) for t in texts[: len(starts)]]
        return [(unescape_role(role), unescape_text(text)) for role, text in said], "".join(map(unescape_text, texts[len(starts) :]))


@lru_cache(maxsize=1)
def chat_template(tokenizer_json: str) -> ChatTemplate:
    return ChatTemplate(tokenizer_json)


def formatted(conversations: DataFrame, tokenizer_json: str) -> DataFrame:
    """One training sequence per conversation of (conv_id, turn, role, text)
    rows: conv_id, input_ids, loss_mask and the printed form."""
    turn = F.struct("turn", whole_text("role").alias("role"), whole_text("text").alias("text"))
    whole = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        template = chat_template(tokenizer_json)
        for batch in batches:
            for at in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                made = [template.assemble((t["role"], t["text"]) for t in turns) for turns in part.column("turns").to_pylist()]
                ids, masks, texts = zip(*made)
                columns = [part.column("conv_id"), pa.array(ids, pa.list_(pa.int32())), pa.array(masks, pa.list_(pa.bool_())), pa.array(texts, pa.string())]
                yield pa.record_batch(columns, names=["conv_id", "input_ids", "loss_mask", "formatted"])

    return whole.mapInArrow(assemble, f"conv_id {whole.schema['conv_id'].dataType.simpleString()}, {SEQUENCE}")


DIGEST = "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint, n_tokens bigint"


def digests(sequences: DataFrame, tokenizer_json: str) -> DataFrame:
    """What every sequence says when it is read back from its ids: digests of
    its turns and of the text under the loss mask, to compare with the source."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        template = chat_template(tokenizer_json)
        for batch in batches:
            found = []
            for ids, mask, text in zip(*(batch.column(c) for c in ("input_ids", "loss_mask", "formatted"))):
                turns, learned = template.turns(ids.values.to_numpy(), mask.values.to_numpy(zero_copy_only=False))
                said = "".join(f"{role}\n{text}\n" for role, text in turns)
                found.append((len(turns), _sha256(said), len(learned), _sha256(learned), len(text.as_py()), len(ids)))
            if found:
                yield pa.record_batch([batch.column("conv_id"), *map(pa.array, zip(*found))], names=["conv_id", *[c.split()[0] for c in DIGEST.split(", ")]])

    return sequences.mapInArrow(read, f"conv_id {sequences.schema['conv_id'].dataType.simpleString()}, {DIGEST}")


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
