"""Personal data: fixed patterns, and more found through the words in front of them.

What the fixed patterns find seeds a graph of contexts (the one or two words
before an identifier) and values.  Spark scores it in rounds: a context is
trusted for a kind when most values behind it are believed to be of that kind,
and a trusted context lends belief to its other values.  The trusted contexts
are then joined to what stands behind them in every text, which marks
identifiers that the fixed patterns miss, such as a phone number without its
country code.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from feedlane.llm.rows import fresh_name, text_key
from feedlane.session import materialize, run_folder

KINDS = ("email", "ip", "card", "phone")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile("[0-9]")

MARK = re.compile("[0-9@]")
VALUE = re.compile(r"\S+(?: [0-9(][0-9()./-]*)*")
CLOSING = ".,;:!?\"')]}>|*"
# Stands in a context for the start of the text or line, or the end of an earlier value.
START = "^"
# Longer words stand in a context as a hash.
LONGEST = 80
# Rows that a task holds before it passes them on.
HELD_ROWS = 50_000
# What a value must at least look like to be marked by its context.
SHAPES = {"email": re.compile(r"[^@\s]+@[^@\s]+"), "ip": re.compile(r"[0-9]{1,3}(?:[.:-][0-9]{1,3}){3}"),
          "card": re.compile(r"(?:[ -]?[0-9]){12,19}"), "phone": re.compile(r"[(+]?[0-9](?:[ ()./-]*[0-9]){5,14}")}

Span = tuple[str, int, int, bool]


def luhn(digits: str) -> bool:
    """Whether the digits end in a valid check digit."""
    total = sum(int(d) for d in digits[::-2]) + sum(int(d) * 2 % 10 + int(d) // 5 for d in digits[-2::-2])
    return total % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, looked for around each @ so that long runs of letters cost nothing."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def fixed_spans(text: str) -> list[Span]:
    """Spans ``(kind, start, end, True)`` of the fixed patterns, by kind, then start."""
    found = [("email", a, b, True) for a, b in emails(text)]
    if DIGIT.search(text):
        for m in IP.finditer(text):
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
                found.append(("ip", *m.span(), True))
        for m in CARD.finditer(text):
            if m.end() - m.start() >= 16:
                digits = m[0].replace(" ", "").replace("-", "")
                if 16 <= len(digits) <= 19 and luhn(digits):
                    found.append(("card", *m.span(), True))
        if "+" in text:
            for m in PHONE.finditer(text):
                if 8 <= sum(map(m[0].count, "0123456789")) <= 15:
                    found.append(("phone", *m.span(), True))
    return found


def short(word: str) -> str:
    """A word as it stands in a context."""
    word = word.lower()
    return word if len(word) <= LONGEST else f"#{xxhash.xxh128_hexdigest(word.encode())}"


def mentions(text: str) -> Iterator[tuple[list[str], int, int]]:
    """``(contexts, start, end)`` of everything that holds a digit or @, the longest context first."""
    done = 0
    for hit in MARK.finditer(text):
        if hit.start() < done:
            continue
        before = text[done:hit.start()]
        head = "" if not before or before[-1].isspace() else before.rsplit(None, 1)[-1]
        before = before[:len(before) - len(head)].rstrip()
        start = hit.start() - len(head)
        done = VALUE.match(text, start).end()
        end = start + len(text[start:done].rstrip(CLOSING))
        words = before.rsplit(None, 2)[-2:]
        if words and end > hit.start():
            last = short(words[-1])
            line = before[:len(before) - len(words[-1])].rstrip(" \t")
            first = not line or line[-1] in "\r\n"
            yield [f"{START if first else short(words[0])} {last}", last], start, end


class Places:
    """Spans by kind, to look up what a stretch of text overlaps."""

    def __init__(self, spans: list[Span]):
        self.kinds: dict[str, tuple[list[int], list[int]]] = {}
        for kind, start, end, _ in spans:
            starts, ends = self.kinds.setdefault(kind, ([], []))
            starts.append(start)
            ends.append(end)

    def kind_at(self, start: int, end: int) -> str | None:
        """The first kind with a span that overlaps these characters."""
        for kind, (starts, ends) in self.kinds.items():
            at = bisect_left(starts, end)
            if at and ends[at - 1] > start:
                return kind
        return None


def evidence(docs: DataFrame) -> DataFrame:
    """The graph: ``context, value (hash), kind (null where unknown), n`` over all of ``docs``."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()

        def flush() -> pa.RecordBatch:
            rows = [(*key, n) for key, n in seen.items()]
            seen.clear()
            return pa.RecordBatch.from_pylist([dict(zip(("context", "value", "kind", "n"), r)) for r in rows],
                                              pa.schema([("context", pa.string()), ("value", pa.int64()),
                                                         ("kind", pa.string()), ("n", pa.int64())]))
        for batch in batches:
            for text in batch.column(0).to_pylist():
                known = None
                for contexts, start, end in mentions(text):
                    known = known or Places(fixed_spans(text))
                    value = xxhash.xxh64_intdigest(text[start:end].encode(), 0) - 2**63
                    for context in contexts:
                        seen[context, value, known.kind_at(start, end)] += 1
                    if len(seen) > HELD_ROWS:
                        yield flush()
        yield flush()

    return (docs.select(F.coalesce("text", F.lit("")).alias("text"))
            .mapInArrow(scan, "context string, value long, kind string, n long")
            .groupBy("context", "value", "kind").agg(F.sum("n").alias("n")))


def learn_contexts(docs: DataFrame, rounds: int = 3, trust: float = 0.8, values: int = 5) -> DataFrame:
    """Contexts that announce a kind: ``context, kind, belief``, each context once.

    A context counts when at least ``trust`` of the values behind it are
    believed to be of one kind, among them at least ``values`` different ones.
    Both hold at every size, so further documents elsewhere take no context away.
    """
    graph = materialize(evidence(docs))
    seeds = graph.filter("kind IS NOT NULL").select("value", "kind", F.lit(1.0).alias("belief")).distinct()
    pairs = graph.groupBy("context", "value").agg(F.sum("n").alias("n"))
    totals = pairs.groupBy("context").agg(F.sum("n").alias("all"))
    belief, trusted = seeds, None
    for _ in range(rounds):
        trusted = materialize(
            pairs.join(belief, "value").groupBy("context", "kind")
            .agg(F.sum(F.col("n") * F.col("belief")).alias("held"), F.count(F.lit(1)).alias("values"))
            .filter(F.col("values") >= values).join(totals, "context")
            .select("context", "kind", (F.col("held") / F.col("all")).alias("belief")).filter(F.col("belief") >= trust))
        belief = seeds.union(pairs.join(trusted, "context").select("value", "kind", "belief")).groupBy(
            "value", "kind").agg(F.max("belief").alias("belief"))
    best = F.max_by("kind", F.struct("belief", "kind")).alias("kind")
    return trusted.groupBy("context").agg(best, F.max("belief").alias("belief"))


def added_spans(docs: DataFrame, contexts: DataFrame) -> DataFrame:
    """``doc_id, text_key, added``: the spans that trusted contexts mark beside the fixed ones.

    Of a value's contexts the longest trusted one names the kind.  Rows without such spans are left out.
    """
    fields = ["doc_id", "text_key", "context", "kind", "words", "place", "start", "end"]
    kinds = "doc_id long, text_key long, context string, kind string, words int, place long, start long, end long"

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = pa.schema([(f, pa.string() if f in ("context", "kind") else pa.int32() if f == "words" else pa.int64())
                           for f in fields])
        rows: list[tuple] = []

        def flush() -> pa.RecordBatch:
            out = pa.RecordBatch.from_pylist([dict(zip(fields, r)) for r in rows], types)
            rows.clear()
            return out

        for batch in batches:
            for doc, key, text in zip(*(c.to_pylist() for c in batch.columns)):
                known = None
                for found, start, end in mentions(text):
                    known = known or Places(fixed_spans(text))
                    for kind, shape in SHAPES.items():
                        hit = shape.search(text, start, end)
                        if hit and not known.kind_at(*hit.span()):
                            rows += [(doc, key, c, kind, len(found) - n, start, *hit.span()) for n, c in enumerate(found)]
                    if len(rows) > HELD_ROWS:
                        yield flush()
        yield flush()

    texts = docs.select(F.col("doc_id").cast("long"), text_key().alias("text_key"), F.coalesce("text", F.lit("")).alias("text"))
    span = F.struct("kind", "start", "end", F.lit(False).alias("fixed"))
    marked = texts.mapInArrow(scan, kinds).join(contexts, ["context", "kind"]).groupBy("doc_id", "text_key", "place").agg(
        F.max_by(span, F.struct("words", "belief", "kind")).alias("span"))
    return marked.groupBy("doc_id", "text_key").agg(F.collect_list("span").alias("added"))


def with_added(docs: DataFrame, contexts: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with the ``added_spans`` of each row in a new column, and that column's name."""
    doc, key, more = (fresh_name(docs, c) for c in ("same_doc", "same_text", "added"))
    extra = added_spans(docs, contexts).select(F.col("doc_id").alias(doc), F.col("text_key").alias(key),
                                               F.col("added").alias(more))
    # Read from a file, their size is known, and Spark moves the texts only where they are too many to broadcast.
    folder = run_folder(docs.sparkSession, "added_spans")
    extra.write.parquet(folder)
    extra = docs.sparkSession.read.schema(extra.schema).parquet(folder)
    joined = docs.join(extra, F.col("doc_id").cast("long").eqNullSafe(F.col(doc)) & (text_key() == F.col(key)), "left")
    return joined.drop(doc, key), more


def with_spans(docs: DataFrame, contexts: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with all spans of ``text`` in a new column, and that column's name.

    The column is ``array<struct<kind, start, end, fixed>>``, by kind, then
    start.  Positions count code points; the end is exclusive.  A null text has none.
    """
    @F.pandas_udf("array<struct<kind:string,start:long,end:long,fixed:boolean>>")
    def spans(texts: pd.Series, added: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("kind", "start", "end", "fixed"), s)) for s in together(t, more)]
                          for t, more in zip(texts, added)])

    (found, more), out = with_added(docs, contexts), fresh_name(docs, "spans")
    return found.withColumn(out, spans(F.coalesce("text", F.lit("")), F.col(more))).drop(more), out


def together(text: str, added: Iterable[dict] | None) -> list[Span]:
    """The fixed spans of a text and the added ones, by kind, then start."""
    spans = fixed_spans(text)
    if added is None:
        return spans
    return sorted([*spans, *((s["kind"], s["start"], s["end"], False) for s in added)],
                  key=lambda s: (KINDS.index(s[0]), s[1]))


def redact(docs: DataFrame, contexts: DataFrame) -> DataFrame:
    """``docs`` with every span in ``text`` replaced by its kind, such as ``[EMAIL]``.

    Null texts stay null.  ``n_chars``, where present, follows the new text;
    other columns are unchanged.  Spans are found and replaced in one step:
    with two, each task would keep two Python processes.
    """
    @F.pandas_udf("string")
    def clean(texts: pd.Series, added: pd.Series) -> pd.Series:
        return pd.Series([None if t is None else blank(t, together(t, more)) for t, more in zip(texts, added)], dtype=object)

    found, more = with_added(docs, contexts)
    out = found.withColumn("text", clean("text", more)).drop(more)
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if (
        "n_chars" in docs.columns) else out


def blank(text: str, spans: list[Span]) -> str:
    """The text with spans replaced; of overlapping spans the first names the kind."""
    parts, done = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            parts += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])
