"""Conversations as one marked-up text each, checked by reading them back.

A turn is written as a start mark, its role, a line break, its text and an end
mark. The result is parsed again; as long as the turns found differ from the
source, texts that could be taken for marks are escaped.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.tables import map_batches

START, END = "<|im_start|>", "<|im_end|>\n"
TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    """One more backslash between each `<` and `|`, so that no mark remains."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escape_role(role: str) -> str:
    return escape(role.replace("%", "%25").replace("\n", "%0A"))


def unescape_role(role: str) -> str:
    return unescape(role).replace("%0A", "\n").replace("%25", "%")


def parse(formatted: str) -> list[tuple[str, str, int, int]] | None:
    """Role, text, and start and end of the text as written, of every turn; None where the text is no conversation."""
    turns, at = [], 0
    while at < len(formatted):
        m = TURN.match(formatted, at)
        if not m:
            return None
        turns.append((unescape_role(m[1]), unescape(m[2]), m.start(2), m.end(2)))
        at = m.end()
    return turns


def format_turns(turns: list[tuple[str, str]], learnt: str = "assistant") -> tuple[str, list[int]]:
    """The formatted text, and the start and end of each text of the role that is learnt."""
    written = [(escape_role(role), text) for role, text in turns]
    while True:
        formatted = "".join(f"{START}{role}\n{text}{END}" for role, text in written)
        found = parse(formatted)
        if found is not None and [turn[:2] for turn in found] == turns:
            return formatted, [at for role, _, start, end in found if role == learnt for at in (start, end)]
        written = [(role, escape(source)) for (role, _), (_, source) in zip(written, turns, strict=True)]


def format_conversations(rows: DataFrame) -> DataFrame:
    """conv_id, formatted and loss_spans (start and end, in code points, of each text to learn) per conversation.

    `rows` has conv_id, turn, role and text; turns are taken in order of turn,
    those with equal or missing numbers by role and text, missing ones first.
    Missing roles and texts count as empty. Rows without a conv_id form one
    conversation. Other columns are ignored.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = rows.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    def write(batch: pa.RecordBatch) -> dict:
        written = [format_turns([(t["role"], t["text"]) for t in turns]) for turns in batch["turns"].to_pylist()]
        return {"conv_id": batch["conv_id"], "formatted": [w[0] for w in written], "loss_spans": [w[1] for w in written]}

    return map_batches(grouped, write, "conv_id bigint, formatted string, loss_spans array<bigint>")


def summarise_formatted(conversations: DataFrame) -> DataFrame:
    """Turns, text under the loss mask and lengths of formatted conversations, all read from the formatted text."""

    def read(batch: pa.RecordBatch) -> dict:
        out = {name: [] for name in ("n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")}
        for formatted, spans in zip(batch["formatted"].to_pylist(), batch["loss_spans"].to_pylist(), strict=True):
            turns = parse(formatted)
            learnt = "".join(unescape(formatted[a:b]) for a, b in zip(spans[::2], spans[1::2], strict=True))
            out["n_turns"].append(len(turns))
            out["turns_sha256"].append(_digest("".join(f"{role}\n{text}\n" for role, text, *_ in turns)))
            out["loss_chars"].append(len(learnt))
            out["loss_sha256"].append(_digest(learnt))
            out["formatted_chars"].append(len(formatted))
        return {"conv_id": batch["conv_id"], **out}

    schema = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    return map_batches(conversations, read, schema)


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()
