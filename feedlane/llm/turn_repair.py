"""Repairs the order of roles in conversations with the cheapest edits.

A conversation should read: perhaps a system turn, then user and assistant in
turn, ending with the assistant; or nothing at all.  Its turns are aligned to
the alternating string of every length that can still win (Wagner-Fischer), in
a band around the diagonal that the best cost so far leaves open (Ukkonen), and
the edits read back from each alignment are compared.

Long conversations are cut at any turn.  A piece is aligned once for each role
that may stand before it, and pieces join into longer ones in pairs, so a
conversation that fills a third of the table is aligned by many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from feedlane.session import materialize

#: Cost of giving a turn another role, removing it, adding an empty one, keeping one that breaks off.
REROLE, DELETE, INSERT, BROKEN = 3, 4, 3, 3
#: Turns aligned at a time; short pieces repeat, so most are looked up.
PIECE = 8
#: What stands before a piece: nothing, a system turn, a user turn, an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
STATE = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
WHITE_SPACE = " \t\n\x0b\x0c\r"
PATHS = "array<struct<enter: long, leave: long, cost: long, audit: string>>"
EDITS = "conv_id long, at long, place long, edit string, new_role string"


def band(more: int, limit: float) -> tuple[int, int]:
    """How far target and turns may drift apart for a target ``more`` turns longer, at a cost within ``limit``."""
    def least(drift: int) -> int:
        return sum(INSERT * d if d > 0 else -DELETE * d for d in (drift, more - drift))

    low, high = min(0, more), max(0, more)
    while least(low - 1) <= limit:
        low -= 1
    while least(high + 1) <= limit:
        high += 1
    return low, high


def align(turns: list[tuple[str, str]], target: str, limit: float) -> tuple[float, str]:
    """Cost and edits of the cheapest way from ``turns`` to ``target``; infinite beyond ``limit``.

    A turn is its role's initial and its fault.  Costs run from the end, so that
    reading forward and taking the first letter of D, I, K, R that keeps the
    cost gives the smallest of equally cheap edit strings.
    """
    n, m, never = len(turns), len(target), float("inf")
    low, high = band(m - n, limit)
    rest = [[never] * (m + 2) for _ in range(n + 2)]
    moves = [[""] * (m + 1) for _ in range(n + 1)]
    for i in range(n, -1, -1):
        role, fault = turns[i] if i < n else ("", "blank")
        here, below, move = rest[i], rest[i + 1], moves[i]
        stays = i < n and fault in ".t"
        broken = BROKEN if fault == "t" else 0
        for j in range(min(m, i + high), max(0, i + low) - 1, -1):
            if i == n and j == m:
                here[j] = 0
                continue
            best, letter = (DELETE + below[j], "D") if i < n else (never, "")
            if j < m:
                free = target[j] != "s"
                if free and INSERT + here[j + 1] < best:
                    best, letter = INSERT + here[j + 1], "I"
                if stays and role == target[j]:
                    if broken + below[j + 1] < best:
                        best, letter = broken + below[j + 1], "K"
                elif stays and free and REROLE + broken + below[j + 1] < best:
                    best, letter = REROLE + broken + below[j + 1], "R"
            here[j], move[j] = best, letter
    if rest[0][0] > limit or rest[0][0] == never:
        return never, ""
    i = j = 0
    audit = []
    while i < n or j < m:
        audit.append(letter := moves[i][j])
        i, j = i + (letter != "I"), j + (letter != "D")
    return rest[0][0], "".join(audit)


def cheapest(turns: list[tuple[str, str]], first: str) -> dict[int, tuple[float, str]]:
    """By the role that ends it, the cheapest alignment to any string that begins with ``first`` and alternates."""
    n = len(turns)
    able = sum(fault in ".t" for _, fault in turns)
    found: dict[int, tuple[float, str]] = {}
    after = "ua" if first != "a" else "au"
    endless = ("s" if first == "s" else "") + after * (n + 2 + DELETE * n // INSERT)
    for length in sorted(range(1, len(endless) + 1), key=lambda m: abs(m - able)):
        target = endless[:length]
        leave = STATE[target[-1]]
        best = found.get(leave, (float("inf"), ""))
        kept = min(able, length)
        if DELETE * (n - kept) + INSERT * (length - kept) > best[0]:
            continue  # no alignment to this length can win
        limit = min(best[0], DELETE * n + INSERT * length)
        new = align(turns, target, limit)
        if new[0] < float("inf"):
            found[leave] = min(best, new)
    return found


Paths = dict[tuple[int, int], tuple[float, str]]


@lru_cache(50_000)
def piece_paths(codes: str) -> Paths:
    """The cheapest edits of a piece for each state before and after it."""
    turns = list(zip(codes[::2], codes[1::2]))
    gone = (DELETE * len(turns), "D" * len(turns))
    from_user, from_assistant, from_system = (cheapest(turns, f) for f in "uas")
    paths = {(state, state): gone for state in range(4)}
    for enter, families in ((START, (from_user, from_system)), (SYSTEM, (from_user,)), (USER, (from_assistant,)),
                            (ASSISTANT, (from_user,))):
        for family in families:
            for leave, path in family.items():
                paths[enter, leave] = min(path, paths.get((enter, leave), path))
    return paths


def joined(parts: list[Paths]) -> Paths:
    """The cheapest edits of neighbouring pieces taken together.

    Equally cheap edits of one piece never begin one another, so the smallest
    whole string is made of the smallest parts.
    """
    while len(parts) > 1:
        parts = [_pair(*parts[k:k + 2]) if k + 1 < len(parts) else parts[k] for k in range(0, len(parts), 2)]
    return parts[0]


def _pair(left: Paths, right: Paths) -> Paths:
    found: Paths = {}
    for (enter, middle), (cost, audit) in left.items():
        for (begin, leave), (more, rest) in right.items():
            if begin == middle and cost + more <= found.get((enter, leave), (cost + more,))[0]:
                path = (cost + more, audit + rest)
                found[enter, leave] = min(path, found.get((enter, leave), path))
    return found


def segment_paths(codes: str) -> list[tuple]:
    """``piece_paths`` of a run of turns of any length."""
    parts = [piece_paths(codes[k:k + 2 * PIECE]) for k in range(0, len(codes), 2 * PIECE)]
    return [(*states, *path) for states, path in joined(parts).items()]


def whole_path(segments: list) -> tuple:
    """The cheapest edits of a conversation from its segments, and its wrong neighbours."""
    paths = joined([{(p.enter, p.leave): (p.cost, p.audit) for p in s.paths} for s in segments])
    cost, audit = min(paths[START, leave] for leave in (START, ASSISTANT) if (START, leave) in paths)
    illegal = sum(s.illegal for s in segments)
    illegal += sum(a.last + b.first not in ("su", "ua", "au") for a, b in zip(segments, segments[1:]))
    return cost, audit, illegal


def wrong_neighbours(codes: str) -> int:
    """Neighbours within a run of turns whose roles may not follow each other."""
    return sum(a + b not in ("su", "ua", "au") for a, b in zip(codes[::2], codes[2::2]))


def list_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each edit of each conversation: its place among the turns, and the role it gives."""
    for batch in batches:
        for row in batch.to_pylist():
            letters = np.frombuffer(row["audit"].encode(), "S1")
            ends = np.cumsum([s["turns"] for s in row["segments"]])
            begins = np.array([s["place"] for s in row["segments"]]) - (ends - [s["turns"] for s in row["segments"]])
            system = int((letters != b"D").sum() % 2)  # only a system turn makes the number of turns odd
            used = made = 0
            for at in range(0, len(letters), 1 << 16):
                part = letters[at:at + (1 << 16)]
                turn = used + np.cumsum(part != b"I") - 1
                out = made + np.cumsum(part != b"D") - 1
                place = begins[np.searchsorted(ends, turn.clip(0), "right").clip(0, len(ends) - 1)] + turn
                role = np.where((out - system) % 2 == 0, "user", "assistant").astype(object)
                kept = (part == b"K") | (part == b"D")
                yield pa.RecordBatch.from_arrays([
                    pa.array([row["conv_id"]] * len(part), pa.int64()), pa.array(at + np.arange(len(part))),
                    pa.array(place, mask=part == b"I"), pa.array(part.astype(str).astype(object), pa.string()),
                    pa.array(role, pa.string(), mask=kept)], ["conv_id", "at", "place", "edit", "new_role"])
                used, made = int(turn[-1]) + 1, int(out[-1]) + 1


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Reports and repaired turns of conversations (``conv_id, turn, role, text``).

    Turns are taken by ``turn``, nulls first, then by role and text.  A null role
    or text counts as one space.  A turn is blank (white space only), else a
    duplicate (role and text stood earlier), else truncated (its last visible
    character is not ``.``, ``!`` or ``?``), else sound.

    The first table has one row for each conversation: ``conv_id, gaps, blank,
    duplicate, truncated, illegal, cost, audit``.  ``gaps`` counts the missing turn
    numbers, ``illegal`` the neighbours whose roles may not follow each other,
    and ``audit`` lists the cheapest edits in order: Keep, Rerole, Delete, Insert.
    Blank and duplicate turns are always deleted.  The second has the turns that
    remain, in the order of ``at``: ``conv_id, at, role, text, edit``.

    Turns without a conversation form one together.  An empty table gives two
    empty ones; other columns are ignored.
    """
    said = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    order = ["conv_id", "turn", "role"]
    rows = materialize(said.repartitionByRange(*order, F.substring("text", 1, 64)).sortWithinPartitions(*order, "text")
                       .withColumn("place", F.monotonically_increasing_id()))
    last = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    narrow = rows.select("conv_id", "turn", "place", F.substring("role", 1, 1).alias("initial"), last.alias("last"),
                         F.sha2(F.concat_ws("\n", F.sha2("role", 256), "text"), 256).alias("said"))
    first = narrow.groupBy("conv_id", "said").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("new"))
    fault = (F.when(F.col("last") == "", "b").when(F.col("new").isNull(), "d")
             .when(~F.col("last").isin(*".!?"), "t").otherwise("."))
    role = F.when(F.col("initial").isin(*"sua"), F.col("initial")).otherwise("-")
    judged = narrow.join(first, "place", "left").select(
        "conv_id", "turn", "place", fault.alias("fault"), F.concat(role, fault).alias("code"))
    judged = judged.withColumn("block", F.shiftright("place", 33))  # the partition that holds the turn
    segments = judged.groupBy("conv_id", "block").agg(
        F.min("place").alias("place"), F.count("*").alias("turns"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "code"))), lambda t: t["code"]), "").alias("codes"))
    ends = [F.substring("codes", 1, 1).alias("first"), F.substring("codes", -2, 1).alias("last")]
    segments = segments.select("conv_id", F.struct(
        "block", "place", "turns", *ends, F.udf(wrong_neighbours, "long")("codes").alias("illegal"),
        F.udf(segment_paths, PATHS)("codes").alias("paths")).alias("segment"))
    whole = (segments.groupBy("conv_id").agg(F.array_sort(F.collect_list("segment")).alias("segments"))
             .select("conv_id", "segments", F.udf(whole_path, "cost long, audit string, illegal long")("segments").alias("found")))
    whole = materialize(whole.select("conv_id", "found.*", F.transform(
        "segments", lambda s: F.struct(s["place"].alias("place"), s["turns"].alias("turns"))).alias("segments")))

    numbers = judged.groupBy("conv_id", "turn").agg(*(F.count_if(F.col("fault") == f).alias(f) for f in "bdt"))
    numbers = numbers.groupBy(F.col("conv_id").alias("id")).agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("long").alias("gaps"),
        F.sum("b").alias("blank"), F.sum("d").alias("duplicate"), F.sum("t").alias("truncated"))
    reports = whole.join(numbers, F.col("conv_id").eqNullSafe(F.col("id"))).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")

    edits = whole.select("conv_id", "audit", "segments").mapInArrow(list_edits, EDITS).filter("edit != 'D'")
    repaired = edits.join(rows.select("place", "role", "text"), "place", "left").select(
        "conv_id", "at", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"), "edit")
    return reports, repaired


def transcript_hashes(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines in the order of ``at``: ``conv_id, sha256``.

    A digest reads its text in order, so each conversation is one task's work;
    the task sorts on disk and holds one batch of turns at a time.
    """
    lines = turns.select("conv_id", "at", F.concat_ws(":", "role", "text").alias("line"))
    return lines.repartition("conv_id").sortWithinPartitions("conv_id", "at").mapInArrow(
        _hash_lines, "conv_id long, sha256 string")


def _hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ids, hashes, state = [], [], None

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(hashes, pa.string())], ["conv_id", "sha256"])

    for part in batches:
        for conv_id, line in zip(part.column("conv_id").to_pylist(), part.column("line").to_pylist()):
            if state is None or conv_id != ids[-1]:
                if state is not None:
                    hashes.append(state.hexdigest())
                    if len(ids) >= 10_000:
                        yield batch()
                        ids, hashes = [], []
                ids.append(conv_id)
                state = hashlib.sha256()
            else:
                state.update(b"\n")
            state.update(line.encode())
    if state is not None:
        hashes.append(state.hexdigest())
        yield batch()
