"""Packing tokenised documents into training sequences with a controlled source mixture.

Documents queue up by source.  In each round every source gains its share of
one window in tokens; documents leave a queue once its credit covers them, and
what is left over is the source's deficit in the next round.  The stream is cut
at window borders, so only the last window of a partition needs padding.
"""

from __future__ import annotations

import json
import re
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F
from tokenizers import Tokenizer

from feedlane.session import materialize

# Bytes of text that one partition packs.
PARTITION_BYTES = 16 << 20
# Most words whose ids a task remembers.
CACHED_WORDS = 400_000

# Texts of these characters are split here; in others, Unicode rules may differ, and the tokenizer does it.
OTHER = re.compile(r"[^\x00-\x1b\x20-įı-ſ]")
LETTER, NUMBER = "a-zªµºß-öø-ÿĀ-ſ", "0-9²³¹¼½¾"
WORD = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{LETTER}]+|[{NUMBER}]|[^\s{LETTER}{NUMBER}]+")
# The tokenizer settings that WORD follows.
WORD_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


class Encoder(dict):
    """Text to little-endian 32-bit token ids; remembers the ids of each word.

    Exact for tokenizers that treat lower-cased words one by one; others, and
    texts in other scripts or with special tokens, go through the tokenizer whole.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        spec = json.loads(self.tokenizer.to_str())
        steps = (spec["pre_tokenizer"] or {}).get("pretokenizers", [{}])
        lower = [n["type"] for n in (spec["normalizer"] or {}).get("normalizers", [])] == ["NFC", "Replace", "Lowercase"]
        self.by_word = lower and steps[0].get("pattern") == {"Regex": WORD_SPLIT} and steps[0].get("invert") is True
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends_word[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = True

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def learn(self, words: set[str]) -> None:
        """Remember the ids of new words; they are encoded in one text and told apart by their last tokens."""
        new = list(words - self.keys())
        parts = [new[at:at + 1000] for at in range(0, len(new), 1000)]
        for some, found in zip(parts, self.tokenizer.encode_batch_fast([" ".join(p) for p in parts], add_special_tokens=False)):
            ids = np.array(found.ids, "<u4")
            ends = (np.flatnonzero(self.ends_word[ids]) + 1).tolist()
            if len(ends) == len(some):
                data = ids.tobytes()
                self.update((w, data[4 * a:4 * b]) for w, a, b in zip(some, [0, *ends], ends))
            else:
                self.update((w, self.whole(w)) for w in some)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text."""
        def split(text: str) -> list[str] | None:
            plain = self.by_word and not OTHER.search(text) and not any(s in text for s in self.special)
            return WORD.findall(text.lower()) if plain else None

        out: list[bytes] = []
        for at in range(0, len(texts), 500):
            some = texts[at:at + 500]
            words = [split(t) for t in some]
            used = {w for own in words if own for w in own}
            if len(self) > CACHED_WORDS:  # go on with the words of this batch
                kept = {w: self[w] for w in used if w in self}
                self.clear()
                self.update(kept)
            self.learn(used)
            out += [self.whole(t) if own is None else b"".join(map(self.__getitem__, own)) for t, own in zip(some, words)]
        return out


class SharedEncoder:
    """One encoder for each task process, made where it is first used.

    As a broadcast it goes, with all words it remembers, once the process works for another job.
    """

    def __init__(self, path: str):
        self.path = path

    @cached_property
    def encoder(self) -> Encoder:
        return Encoder(self.path)


def serving_order(source: np.ndarray, tokens: np.ndarray, share: np.ndarray, carried: np.ndarray,
                  window: int) -> np.ndarray:
    """The order in which deficit round-robin serves the documents.

    ``source`` numbers each document's queue; ``share`` is each queue's part of
    a window and ``carried`` the credit in tokens it starts with.  A document
    leaves in the first round whose credit covers it and all before it.
    """
    queue = np.argsort(source, kind="stable")
    total = np.cumsum(tokens[queue])
    first = np.searchsorted(source[queue], source[queue])
    until = total - (total - tokens[queue])[first]  # tokens of the queue up to the document's end
    s = source[queue]
    with np.errstate(divide="ignore"):
        turn = np.ceil((until - carried[s]) / (share[s] * window))
    return queue[np.lexsort((until, s, np.maximum(turn, 0)))]


def pieces(lengths: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Cut documents laid end to end at window borders: ``(document, start, length, window, offset)``."""
    end = np.cumsum(lengths)
    begin = end - lengths
    count = (end - 1) // window - begin // window + 1
    doc = np.repeat(np.arange(len(lengths)), count)
    nth = np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)
    seq = begin[doc] // window + nth
    at = np.maximum(begin[doc], seq * window)
    return doc, at - begin[doc], np.minimum(end[doc], (seq + 1) * window) - at, seq, at - seq * window


def pack(docs: DataFrame, tokenizer: str, window: int = 4096, end_id: int = 2,
         mixture: dict[str, float] | None = None) -> DataFrame:
    """Pack every document into sequences of ``window`` tokens.

    Returns one row per piece: ``doc_id, source, start, length, doc_tokens,
    sequence_id, offset, ids`` (binary, little-endian unsigned 32-bit).  Each
    document ends with ``end_id``; null text is empty.  ``mixture`` gives the
    target part of tokens by source; the default is each source's own part of
    the corpus, so all queues end together.  Sources without a target come
    last; nothing is left out.  Null sources form one queue.  Documents are
    dealt to partitions by hash, and each partition starts with the deficits
    that the ones before it leave, estimated from text sizes.
    """
    text, source = F.coalesce("text", F.lit("")), F.coalesce("source", F.lit(""))
    deal = F.xxhash64("doc_id", text)
    sizes = materialize(docs.select(source.alias("source"), deal.alias("deal"),
                                    (F.octet_length(text) + 3).cast("long").alias("bytes")))
    parts = max(1, -(-(sizes.agg(F.sum("bytes")).first()[0] or 0) // PARTITION_BYTES))
    part = F.pmod("deal", F.lit(parts)).alias("part")
    held = sizes.groupBy("source", part).agg(F.sum("bytes").alias("bytes"))
    by_source = held.groupBy("source").agg(F.sum("bytes").alias("all"))
    if mixture is None:
        target = by_source.select("source", (F.col("all") / sizes.agg(F.sum("bytes")).first()[0] if parts else F.lit(0.0))
                                  .alias("share"))
    else:
        whole = sum(mixture.values())
        target = docs.sparkSession.createDataFrame([(k or "", v / whole) for k, v in mixture.items()],
                                                   "source string, share double")
    by_part = held.groupBy("part").agg(F.sum("bytes").alias("part_bytes"))
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    credit = (held.join(by_part, "part").join(target, "source", "left").withColumn("share", F.coalesce("share", F.lit(0.0)))
              .select("part", "source", "share", "bytes",
                      F.coalesce(F.sum(F.col("share") * F.col("part_bytes") - F.col("bytes")).over(before),
                                 F.lit(0.0)).alias("carried")))

    shared = docs.sparkSession.sparkContext.broadcast(SharedEncoder(tokenizer))

    def fill(queues: pa.Table, rows: pa.Table) -> pa.Table:
        names = queues.column("source").to_pylist()
        number = {s: k for k, s in enumerate(names)}
        ids = [x + end_id.to_bytes(4, "little") for x in shared.value.encoder.encode(rows.column("text").to_pylist())]
        tokens = np.array([len(x) // 4 for x in ids], np.int64)
        queue = np.array([number[s] for s in rows.column("source").to_pylist()], np.int64)
        rate = tokens.sum() / max(1, sum(queues.column("bytes").to_pylist()))  # tokens in a byte of text
        order = serving_order(queue, tokens, queues.column("share").to_numpy(),
                              queues.column("carried").to_numpy() * rate, window)
        doc, start, length, seq, offset = pieces(tokens[order], window)
        doc = order[doc]
        first = int(rows.column("part")[0].as_py()) << 32
        cut = [ids[d][4 * a:4 * (a + n)] for d, a, n in zip(doc.tolist(), start.tolist(), length.tolist())]
        return pa.table({"doc_id": rows.column("doc_id").take(pa.array(doc)),
                         "source": rows.column("source").take(pa.array(doc)), "start": start, "length": length,
                         "doc_tokens": tokens[doc], "sequence_id": seq + first, "offset": offset,
                         "ids": pa.array(cut, pa.binary())})

    rows = docs.select(F.pmod(deal, F.lit(parts)).alias("part"), F.col("doc_id").cast("long"), source.alias("source"),
                       text.alias("text"))
    return credit.groupBy("part").cogroup(rows.groupBy("part")).applyInArrow(
        fill, "doc_id long, source string, start long, length long, doc_tokens long, sequence_id long, offset long, "
              "ids binary")
