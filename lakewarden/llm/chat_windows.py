"""Conversations as training windows with a token budget.

A running sum of turn lengths places every turn in its conversation.  Windows
consist of whole turns.  Each repeats the opening system turn and a limited
stretch of history, so that its first answer has a context, and every answer is
a training target in exactly one window.

The format marks turns with ``<|im_start|>`` and ``<|im_end|>``.  The same
marks inside a text get a backslash, which reading removes again.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewarden.llm.frames import kept_table, slices
from lakewarden.llm.packing import TextIds
from lakewarden.operators.ordered import running_sum

START, END = "<|im_start|>", "<|im_end|>"
TARGET_ROLE, SYSTEM_ROLE = "assistant", "system"
WINDOW_TOKENS = 2048
HISTORY_TOKENS = 512
# Long conversations are cut into stretches of so many windows, each built on its own.
WINDOWS_PER_STRETCH = 32
TURNS_PER_BUCKET = 256
NO_ID = -(1 << 63)

WINDOW_SCHEMA = (
    "conv_id bigint, window bigint, text string, loss_spans array<struct<start:bigint,end:bigint>>, "
    "repeated_turns bigint, tokens bigint"
)
DIGEST_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint, n_windows bigint"
)

_MARK = re.compile(r"<(\\*)\|")
_ESCAPED = re.compile(r"<\\(\\*)\|")
_TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def escaped(text: str) -> str:
    return _MARK.sub(r"<\\\1|", text)


def unescaped(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def written_role(role: str) -> str:
    return escaped(role.replace("%", "%25").replace("\n", "%0A"))


def read_role(role: str) -> str:
    return unescaped(role).replace("%0A", "\n").replace("%25", "%")


def written_turn(role: str, text: str) -> str:
    return f"{START}{written_role(role)}\n{escaped(text)}{END}\n"


@dataclass
class Window:
    """A window under construction."""

    tokens: int = 0
    length: int = 0
    repeated: int = 0
    parts: list[str] = field(default_factory=list)
    spans: list[dict[str, int]] = field(default_factory=list)

    def add(self, turn: dict, repeat: bool) -> None:
        part = written_turn(turn["role"], turn["text"])
        if not repeat and turn["role"] == TARGET_ROLE:
            start = self.length + part.index("\n") + 1
            self.spans.append({"start": start, "end": self.length + len(part) - len(END) - 1})
        self.parts.append(part)
        self.length += len(part)
        self.tokens += turn["tokens"]
        self.repeated += repeat


def _windows(turns: list[dict], budget: int, history: int) -> Iterator[Window]:
    """Windows over one stretch: turns in order, those marked ``own`` to be covered."""
    system = turns[0] if turns[0]["at"] == 0 and turns[0]["role"] == SYSTEM_ROLE else None
    now = next((i for i, t in enumerate(turns) if t["own"]), len(turns))
    while now < len(turns):
        window = Window()
        if system is not None and now > 0:
            window.add(system, repeat=True)
        room = min(history, budget - window.tokens - turns[now]["tokens"])
        first = now
        while first > (system is not None) and turns[now]["at"] - turns[first - 1]["at"] <= room:
            first -= 1
        for turn in turns[first:now]:
            window.add(turn, repeat=True)
        begun = now
        while now < len(turns) and (now == begun or window.tokens + turns[now]["tokens"] <= budget):
            window.add(turns[now], repeat=False)
            now += 1
        yield window


def chat_windows(
    conversations: DataFrame, tokenizer_dir: str | None = None, budget: int = WINDOW_TOKENS, history: int = HISTORY_TOKENS
) -> DataFrame:
    """Training windows of all conversations (columns ``conv_id``, ``turn``, ``role``, ``text``).

    Gives ``conv_id``, ``window`` (rising within a conversation), ``text``,
    ``loss_spans`` (places of the answers to learn, in characters),
    ``repeated_turns`` (how many turns at the start are context from earlier)
    and ``tokens``.  Only a turn that is longer than the budget makes a window
    exceed it.  Null roles and texts count as empty; turns without a number
    come first, equal numbers are ordered by role and text, and repeated rows
    are repeated turns.  Rows without conversation id form one conversation.
    A conversation of any length is spread over many tasks.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = TextIds(tokenizer_dir or os.environ["TOKENIZER_DIR"])
        for part in slices(batches):
            roles, texts = part.column(2).to_pylist(), part.column(3).to_pylist()
            tokens = [len(tokenizer.of(written_turn(r, t))) // 4 for r, t in zip(roles, texts)]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(tokens, pa.int64())], [*part.schema.names, "tokens"])

    rows = conversations.select(
        F.coalesce(F.col("conv_id").cast("bigint"), F.lit(NO_ID)).alias("conv_id"),
        F.coalesce(F.col("turn").cast("bigint"), F.lit(NO_ID)).alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    counted = kept_table(
        rows.mapInArrow(count, "conv_id bigint, turn bigint, role string, text string, tokens bigint"), "chat-turns")
    bucket = F.floor(F.col("turn") / TURNS_PER_BUCKET)
    placed = running_sum(counted, ["conv_id"], ["turn", "role", "text"], "tokens", bucket, "until").select(
        "conv_id", (F.col("until") - F.col("tokens")).cast("bigint").alias("at"), "role", "text", "tokens")
    placed = kept_table(placed, "placed-turns")

    size = WINDOWS_PER_STRETCH * budget
    stretch = F.floor(F.col("at") / size).cast("bigint")
    own = placed.select("*", stretch.alias("stretch"), F.lit(True).alias("own"))
    before = own.where(F.col("at") >= (F.col("stretch") + 1) * size - history)
    before = before.withColumn("stretch", F.col("stretch") + 1).withColumn("own", F.lit(False))
    later = own.where("stretch > 0").select("conv_id", "stretch").distinct()
    opening = placed.where((F.col("at") == 0) & (F.col("role") == SYSTEM_ROLE)).join(later, "conv_id")
    opening = opening.select(*placed.columns, "stretch", F.lit(False).alias("own"))
    turns = own.unionByName(before).unionByName(opening).dropDuplicates(["conv_id", "stretch", "at"])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = (row for part in slices(batches) for row in part.to_pylist())
        for (conv_id, part), group in groupby(read, key=lambda r: (r["conv_id"], r["stretch"])):
            made = [
                {"conv_id": None if conv_id == NO_ID else conv_id, "window": (part << 20) + i, "text": "".join(w.parts),
                 "loss_spans": w.spans, "repeated_turns": w.repeated, "tokens": w.tokens}
                for i, w in enumerate(_windows(list(group), budget, history))
            ]
            if made:
                yield pa.RecordBatch.from_pylist(made, schema=WINDOW_ARROW)

    ordered = turns.repartition("conv_id", "stretch").sortWithinPartitions("conv_id", "stretch", "at")
    return ordered.mapInArrow(build, WINDOW_SCHEMA)


WINDOW_ARROW = pa.schema([
    ("conv_id", pa.int64()), ("window", pa.int64()), ("text", pa.string()),
    ("loss_spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
    ("repeated_turns", pa.int64()), ("tokens", pa.int64()),
])


def read_turns(text: str) -> list[tuple[str, str]]:
    """Roles and texts of a formatted window, as they were before formatting."""
    return [(read_role(role), unescaped(body)) for role, body in _TURN.findall(text)]


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Checksums of what the windows hold, read back from their text, one row per conversation.

    ``turns_sha256`` covers every turn once as role, line break, text, line
    break; ``loss_sha256`` the text under the loss mask.  Windows stream past
    in order, so a conversation of any length needs little memory.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for part in slices(batches) for row in part.to_pylist())
        for conv_id, group in groupby(rows, key=lambda r: r["conv_id"]):
            turns, loss = hashlib.sha256(), hashlib.sha256()
            n_turns = loss_chars = formatted = n_windows = 0
            for row in group:
                for role, text in read_turns(row["text"])[row["repeated_turns"]:]:
                    turns.update(f"{role}\n{text}\n".encode())
                    n_turns += 1
                for span in row["loss_spans"]:
                    target = unescaped(row["text"][span["start"]:span["end"]])
                    loss.update(target.encode())
                    loss_chars += len(target)
                formatted += len(row["text"])
                n_windows += 1
            values = [conv_id, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), formatted, n_windows]
            yield pa.RecordBatch.from_arrays(
                [pa.array([v], pa.string() if isinstance(v, str) else pa.int64()) for v in values],
                ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "n_windows"])

    ordered = windows.select("conv_id", "window", "text", "loss_spans", "repeated_turns").repartition("conv_id")
    return ordered.sortWithinPartitions("conv_id", "window").mapInArrow(read, DIGEST_SCHEMA)
