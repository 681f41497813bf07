"""Formatting conversations with typed content parts for training.

Each turn becomes ``<turn ROLE>``, its content and ``</turn>``.  A visitor
writes text parts escaped and every other part as a placeholder, and records
what the placeholder stands for and how many tokens it expands to.  Escaping
replaces every ``<`` and backslash of a text, so nothing that a text says can
pass for markup, and reading the format back gives the same turns.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

PARTS = ("array<struct<type:string,text:string,uri:string,width:int,height:int,seconds:double,pages:int>>")
TURN_END = "</turn>\n"
ESCAPES = {"\\": "\\\\", "<": "\\l", ">": "\\g"}
ESCAPED = {v: k for k, v in ESCAPES.items()}
UNESCAPE = re.compile(r"\\[\\lg]")
# Tokens that a placeholder expands to: image tiles of so many pixels a side, audio frames a second, tokens a page.
TILE, FRAMES, PAGE_TOKENS = 28, 25, 1024


def escape(text: str, also: str = "") -> str:
    """The text with control characters escaped; ``also`` may add ``>``."""
    for c in "\\<" + also:
        text = text.replace(c, ESCAPES[c])
    return text


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return UNESCAPE.sub(lambda m: ESCAPED[m[0]], text)


class Flattener:
    """Visits the parts of one turn and keeps their text and attachments in order."""

    def __init__(self):
        self.pieces: list[str] = []
        self.attachments: list[dict] = []

    def visit(self, part: dict | None) -> None:
        kind = (part or {}).get("type") or "text"
        getattr(self, kind if kind in ("text", "image", "audio", "document") else "other")(part or {})

    def text(self, part: dict) -> None:
        self.pieces.append(escape(part.get("text") or ""))

    def image(self, part: dict) -> None:
        self._attach(part, math.ceil((part.get("width") or 0) / TILE) * math.ceil((part.get("height") or 0) / TILE))

    def audio(self, part: dict) -> None:
        self._attach(part, math.ceil((part.get("seconds") or 0) * FRAMES))

    def document(self, part: dict) -> None:
        self._attach(part, (part.get("pages") or 0) * PAGE_TOKENS)

    def other(self, part: dict) -> None:
        self._attach({**part, "type": "attachment"}, 0)

    def _attach(self, part: dict, tokens: int) -> None:
        self.attachments.append({"type": part["type"], "uri": part.get("uri"), "tokens": max(1, tokens)})
        self.pieces.append(f"<{part['type']}>")


def format_conversations(turns: DataFrame, trained: str = "assistant") -> DataFrame:
    """One formatted text for each conversation.

    ``turns`` holds ``conv_id, turn, role, parts`` (see ``PARTS``).  Returns
    ``conv_id, formatted, loss`` (``start, end`` in code points of each
    ``trained`` turn's content), ``attachments`` in the order of their
    placeholders, and ``expanded_tokens``, the tokens that they stand for.
    Turns are put in order by number, then role, then text.  Null roles, parts
    and texts are empty, unknown part types become ``<attachment>``, and rows
    without conv_id form one conversation.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: dict[str, list] = {c: [] for c in ("role", "written", "start", "attachments")}
            for role, parts in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                flat = Flattener()
                for part in parts or []:
                    flat.visit(part)
                head = f"<turn {escape(role or '', '>')}>\n"
                out["role"].append(role or "")
                out["written"].append(head + "".join(flat.pieces) + TURN_END)
                out["start"].append(len(head))
                out["attachments"].append(flat.attachments)
            kinds = pa.list_(pa.struct([("type", pa.string()), ("uri", pa.string()), ("tokens", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(out["role"], pa.string()),
                 pa.array(out["written"], pa.string()), pa.array(out["start"], pa.int64()),
                 pa.array(out["attachments"], kinds)],
                ["conv_id", "turn", "role", "written", "start", "attachments"])

    attachment = "array<struct<type:string,uri:string,tokens:long>>"
    written = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "parts").mapInArrow(
        write, f"conv_id long, turn long, role string, written string, start long, attachments {attachment}")
    before = (Window.partitionBy("conv_id").orderBy("turn", "role", "written")
              .rowsBetween(Window.unboundedPreceding, -1))
    placed = written.withColumn("at", F.coalesce(F.sum(F.length("written")).over(before), F.lit(0).cast("long")))
    loss = F.struct((F.col("at") + F.col("start")).alias("start"),
                    (F.col("at") + F.length("written") - len(TURN_END)).alias("end"))
    whole = placed.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("at", "written", "attachments"))).alias("turns"),
        F.array_sort(F.collect_list(F.when(F.col("role") == trained, loss))).alias("loss"))
    flat = F.flatten(F.col("turns.attachments"))
    return whole.select("conv_id", F.array_join("turns.written", "").alias("formatted"), "loss",
                        flat.alias("attachments"),
                        F.aggregate(flat, F.lit(0).cast("long"), lambda n, a: n + a["tokens"]).alias("expanded_tokens"))


def read_back(formatted: str) -> list[tuple[str, str]]:
    """``(role, content)`` of each turn; placeholders are left as they are."""
    turns = [t.removeprefix("<turn ").split(">\n", 1) for t in formatted.split(TURN_END)[:-1]]
    return [(unescape(role), unescape(text)) for role, text in turns]


def checksums(formatted: DataFrame) -> DataFrame:
    """What the formatted texts read back as, to hold against their source.

    Returns ``conv_id, n_turns, turns_sha256`` (of role, newline, text, newline
    for each turn), ``loss_chars, loss_sha256`` (of the unescaped text under
    the loss mask) and ``formatted_chars``.
    """
    @F.pandas_udf("n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    def read(texts: pd.Series, masks: pd.Series) -> pd.DataFrame:
        rows = []
        for text, mask in zip(texts, masks):
            turns = read_back(text)
            learned = "".join(unescape(text[m["start"]:m["end"]]) for m in mask)
            rows.append((len(turns), sha256("".join(f"{role}\n{said}\n" for role, said in turns)), len(learned),
                         sha256(learned), len(text)))
        return pd.DataFrame(rows, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return formatted.select("conv_id", read("formatted", "loss").alias("r")).select("conv_id", "r.*")


def sha256(text: str) -> str:
    """Lower-case hex digest of the text in UTF-8."""
    return hashlib.sha256(text.encode()).hexdigest()
