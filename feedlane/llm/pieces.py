"""SentencePiece encoding and decoding in numpy batches.

Words of equal length advance together through one Viterbi search: at every
position the hashes of all substrings that end there are looked up among the
sorted hashes of the vocabulary, and each word stores the length of its best
last piece.  For a byte-pair vocabulary a step is allowed when merging the two
neighbouring pieces' characters gives those pieces again; exactly one path is
then allowed, and it is the one that merging the whole word gives.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, functions as F

SPACE = "▁"
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
BASE, LENGTH_SALT = np.uint64(0x100000001B3), np.uint64(0x9E3779B97F4A7C15)
# Bits of a hash that tell most other substrings from pieces before the sorted keys are probed.
FILTER_BITS = 20
# Bits of a pair's place in the table of remembered pairs; a newer pair takes the place of an older one.
PAIR_BITS = 20
# Longer words are searched one by one.
BATCHED_CHARS = 48
CACHED_WORDS, CACHED_PAIRS = 300_000, 500_000
# Texts that are encoded together.
TEXTS = 400


def prefix_hashes(words: list[str]) -> np.ndarray:
    """Hashes of every prefix of equally long words: one row for each length, one column for each word."""
    codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4").reshape(len(words), -1).T
    out = np.zeros((len(codes) + 1, len(words)), np.uint64)
    for j, code in enumerate(codes):
        out[j + 1] = out[j] * BASE + code + np.uint64(1)
    return out


def filter_slot(keys: np.ndarray) -> np.ndarray:
    """The place of each key in the filter."""
    return keys * LENGTH_SALT >> np.uint64(64 - FILTER_BITS)


class Codec:
    """A model file's pieces, with what encoding remembers between batches."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        m, size = self.model, self.model.vocab_size()
        names = [m.id_to_piece(i) for i in range(size)]
        plain = [i for i in range(size) if not (m.is_byte(i) or m.is_control(i) or m.is_unknown(i) or m.is_unused(i))]
        self.number = {names[i]: i for i in plain}
        self.value = {names[i]: m.get_score(i) for i in plain}
        if any(SPACE in p.lstrip(SPACE) for p in self.number):
            raise ValueError("pieces that hold a space inside are not supported")
        self.longest = max(map(len, self.number))
        self.power = np.cumprod(np.append(np.uint64(1), np.full(self.longest, BASE)))
        self.salt = np.arange(self.longest + 1, dtype=np.uint64) * LENGTH_SALT
        alike = defaultdict(list)
        for p in self.number:
            alike[len(p)].append(p)
        keys = np.concatenate([prefix_hashes(group)[-1] + self.salt[size] for size, group in alike.items()])
        ids = np.array([self.number[p] for group in alike.values() for p in group], np.int64)
        order = np.argsort(keys)
        self.keys, self.ids = keys[order], ids[order]
        self.likely = np.zeros(1 << FILTER_BITS, bool)
        self.likely[filter_slot(keys)] = True
        self.names, self.size = names, size
        self.bytes = {m.id_to_piece(i): i for i in range(size) if m.is_byte(i)}
        self.fits: dict[int, bool] = {}
        self.pairs, self.pair_fits = np.full(1 << PAIR_BITS, -1), np.zeros(1 << PAIR_BITS, bool)
        self.words: dict[str, bytes] = {}
        self.written = [b"" if m.is_control(i) else bytes([int(names[i][3:5], 16)]) if m.is_byte(i) else
                        " ⁇ ".encode() if m.is_unknown(i) else names[i].replace(SPACE, " ").encode()
                        for i in range(size)]

    def text_of(self, symbol: int) -> str:
        """A symbol's characters: a piece, a character outside the vocabulary, or nothing before the start."""
        return "" if symbol < 0 else self.names[symbol] if symbol < self.size else chr(symbol - self.size)

    def merged(self, text: str) -> list[str]:
        """Pieces of a short text by merging its best-valued neighbours, leftmost first."""
        parts, value = list(text), self.value.get
        while True:
            best, at = None, 0
            for k in range(len(parts) - 1):
                v = value(parts[k] + parts[k + 1])
                if v is not None and (best is None or v > best):
                    best, at = v, k
            if best is None:
                return parts
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def allowed(self, before: int, piece: int) -> bool:
        """Whether ``piece`` may follow ``before``; remembered."""
        key = (before + 1) << 32 | piece
        if key not in self.fits:
            if len(self.fits) >= CACHED_PAIRS:
                self.fits.clear()
            a, b = self.text_of(before), self.text_of(piece)
            self.fits[key] = self.merged(a + b) == ([a, b] if a else [b])
        return self.fits[key]

    def all_allowed(self, pairs: np.ndarray) -> np.ndarray:
        """``allowed`` for many pairs, each ``(before + 1) << 32 | piece``; most answers come from a table."""
        slot = pairs.view(np.uint64) * LENGTH_SALT >> np.uint64(64 - PAIR_BITS)
        fit, other = self.pair_fits[slot], np.flatnonzero(self.pairs[slot] != pairs)
        if len(other):
            new, inverse = np.unique(pairs[other], return_inverse=True)
            fits = np.array([self.allowed((p >> 32) - 1, p & 0xFFFFFFFF) for p in new.tolist()], bool)
            fit[other] = fits[inverse]
            self.pairs[slot[other]], self.pair_fits[slot[other]] = pairs[other], fit[other]
        return fit

    def search(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Symbols of equally long words, all advanced together: one word's after the other's, and their counts."""
        hashes, rows = prefix_hashes(words), np.arange(len(words))
        length = len(hashes) - 1
        last = np.full((length + 1, len(words)), -1, np.int64)
        back = np.zeros((length + 1, len(words)), np.int64)
        sizes = np.arange(1, self.longest + 1)
        for end in range(1, length + 1):
            most = min(end, self.longest)  # all substrings that end here: one row for each size
            key = (hashes[end] - hashes[end - most:end][::-1] * self.power[1:most + 1, None]
                   + self.salt[1:most + 1, None]).ravel()
            some = np.flatnonzero(self.likely[filter_slot(key)])
            key = key[some]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            hit = self.keys[at] == key
            some, found = some[hit], self.ids[at[hit]]
            singles = np.searchsorted(some, len(words))
            # A character outside the vocabulary stands for itself.
            char = self.size + (hashes[end] - hashes[end - 1] * BASE - np.uint64(1)).astype(np.int64)
            char[some[:singles]] = found[:singles]
            row, piece = np.append(rows, some[singles:] % len(words)), np.append(char, found[singles:])
            size = np.append(np.ones(len(words), np.int64), sizes[some[singles:] // len(words)])
            fit = self.all_allowed((last[end - size, row] + 1) << 32 | piece)
            row, piece, size = row[fit], piece[fit], size[fit]
            np.maximum.at(back[end], row, size)
            best = size == back[end, row]
            last[end, row[best]] = piece[best]
        symbols, end = np.full((len(words), length), -1, np.int64), np.full(len(words), length)
        for step in range(length):  # from each word's end, along the stored lengths
            open_ = np.flatnonzero(end)
            if not len(open_):
                break
            symbols[open_, length - 1 - step] = last[end[open_], open_]
            end[open_] -= back[end[open_], open_]
        return symbols[symbols >= 0], (symbols >= 0).sum(axis=1)

    def search_one(self, word: str) -> list[int]:
        """The same search for one long word."""
        last, back = [-1], [0]
        for end in range(1, len(word) + 1):
            for size in range(min(end, self.longest), 0, -1):
                piece = self.number.get(word[end - size:end], self.size + ord(word[end - 1]) if size == 1 else -1)
                if piece >= 0 and (self.allowed(last[end - size], piece) or size == 1):
                    break
            last.append(piece)
            back.append(size)
        symbols, end = [], len(word)
        while end:
            symbols.append(last[end])
            end -= back[end]
        return symbols[::-1]

    def learn(self, words: Iterable[str]) -> None:
        """Encode the words that are not remembered yet."""
        by_length = defaultdict(list)
        for word in words:
            by_length[len(word)].append(word)
        for length, group in by_length.items():
            if length > BATCHED_CHARS:
                self.words |= {w: self.written_ids(self.search_one(w)) for w in group}
                continue
            for at in range(0, len(group), 20_000):
                some = group[at:at + 20_000]
                symbols, count = self.search(some)
                ends = np.cumsum(count)
                strange = np.add.reduceat(symbols >= self.size, ends - count)
                ids = symbols.astype("<i4").tobytes()
                for word, start, end, odd in zip(some, (ends - count).tolist(), ends.tolist(), strange.tolist()):
                    self.words[word] = self.written_ids(symbols[start:end].tolist()) if odd else ids[4 * start:4 * end]

    def written_ids(self, symbols: list[int]) -> bytes:
        """The ids of some symbols, little-endian."""
        return np.array([i for s in symbols for i in self.final(s)], "<i4").tobytes()

    def final(self, symbol: int) -> list[int]:
        """Ids of a symbol: characters outside the vocabulary become bytes, or unknown."""
        if symbol < self.size:
            return [symbol]
        if not self.bytes:
            return [self.model.unk_id()]
        return [self.bytes[f"<0x{b:02X}>"] for b in chr(symbol - self.size).encode("utf-8", "surrogatepass")]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian 32-bit ids of each text."""
        split = [WORD.findall(self.model.normalize(t)) for t in texts]
        used = {w for words in split for w in words}
        if len(self.words) > CACHED_WORDS:  # go on with the words of this batch
            self.words = {w: self.words[w] for w in used if w in self.words}
        self.learn(used - self.words.keys())
        return [b"".join(map(self.words.__getitem__, words)) for words in split]

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids, without the space that encoding puts in front."""
        text = b"".join(map(self.written.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text.removeprefix(" ")


@lru_cache(maxsize=1)
def codec(path: str) -> Codec:
    """One codec for each task process."""
    return Codec(path)


def encode(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id, ids`` (array of int) of every whole text; null text is empty and has no ids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS):
                some = batch.slice(at, TEXTS)
                ids = codec(model).encode(some.column(1).to_pylist())
                ends = np.cumsum([0, *(len(x) // 4 for x in ids)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), "<i4")))
                yield pa.RecordBatch.from_arrays([some.column(0), lists], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, model: str) -> DataFrame:
    """``doc_id, ids, text`` from ``doc_id, ids``; null ids give an empty text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(1)
            texts = [codec(model).decode(np.asarray(ids[k].values) if ids[k].is_valid else np.zeros(0, np.int32))
                     for k in range(len(ids))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")
