"""Packing documents into token sequences of a fixed length.

How full the sequences get depends only on how many pieces there are of each length, so the packing is worked
out on that histogram (at most ``capacity`` counts, whatever the size of the corpus) and handed back to the
documents by their rank among the pieces of their length:

1. Lengths above a quarter of a sequence are put into groups of equal cardinality and rounded up to the
   longest of their group, which leaves few sizes.
2. A linear programme over fillings of those sizes (column generation with a knapsack) finds how often to use
   each filling.
3. Actual lengths take the places of the rounded ones, the longest first; the last place of a sequence goes to
   the longest piece that the room then left can hold.
4. What is left, short pieces above all, goes where it fits best.
"""

from __future__ import annotations

import os
import re
import zlib
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.byte_tokens import Kept, byte_tokens
from tallyframe.llm.numbering import number_rows, stored_pieces
from tallyframe.sources.tables import load

CAPACITY = 2048
GROUPS = 24
END_OF_DOCUMENT = 0
JOINED_SPACE = re.compile(r"\s ")
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLACES = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"


class TokenBytes:
    """Token ids of whole texts, as little-endian 32-bit integers.  ``mark``, written out in a text, is one token, the first past the ranks."""

    def __init__(self, rank_file: str, mark: str = "<|endoftext|>"):
        self.tokens, self.mark = byte_tokens(rank_file), mark
        self.mark_id = np.array([len(self.tokens.ranks)], "<u4").tobytes()
        self.words = Kept(self.whole)

    def whole(self, text: str) -> bytes:
        return np.array(self.tokens.ids(text), "<u4").tobytes()

    def document(self, text: str) -> bytes:
        return self.mark_id.join(map(self.unmarked, text.split(self.mark)))

    def unmarked(self, text: str) -> bytes:
        """A single space always begins a token, so texts are cut there; white space before a space joins it, and
        texts that have such are encoded whole."""
        if JOINED_SPACE.search(text):
            return self.whole(text)
        first, *rest = text.split(" ")
        return self.words[first] + b"".join([self.words[" " + word] for word in rest])


def token_pieces(docs: DataFrame, rank_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Token counts and checksums of every document's pieces.

    A document is its token ids and one end mark; only documents longer than ``capacity`` are cut, and all their
    pieces but the first are full.
    """
    def pieces(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens, end = TokenBytes(rank_file), np.array([END_OF_DOCUMENT], "<u4").tobytes()
        for frame in frames:
            found = []
            for doc_id, text in zip(frame["doc_id"].astype(object), frame["text"]):
                ids = tokens.document(text or "") + end
                cut = len(ids) // 4 % capacity * 4 if len(ids) > capacity * 4 else len(ids)
                bounds = [0, *range(cut or capacity * 4, len(ids), capacity * 4), len(ids)]
                found += [(doc_id, i, a // 4, (b - a) // 4, zlib.crc32(ids[a:b]))
                          for i, (a, b) in enumerate(zip(bounds, bounds[1:]))]
            yield pd.DataFrame(found, columns=["doc_id", "piece", "start", "length", "ids_crc32"]).astype(
                {"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(pieces, PIECES)


def best_fillings(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[np.ndarray, float]]:
    """Fillings of a sequence with ``sizes`` and how often to use each, from the linear programme that covers
    ``demand`` with the fewest sequences."""
    basis, costs = np.diag((capacity // sizes).astype(float)), np.ones(len(sizes))
    for _ in range(40 * len(sizes)):
        prices = np.linalg.solve(basis.T, costs)
        value, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
        for room in range(int(sizes.min()), capacity + 1):
            value[room], last[room] = value[room - 1], -1
            fits = np.flatnonzero(sizes <= room)
            gains = value[room - sizes[fits]] + prices[fits]
            if gains.max() > value[room] + 1e-12:
                value[room], last[room] = gains.max(), fits[gains.argmax()]
        if value[capacity] <= 1 + 1e-7:
            break
        filling, room = np.zeros(len(sizes)), capacity
        while room > 0:
            if last[room] < 0:
                room -= 1
            else:
                filling[last[room]] += 1
                room -= sizes[last[room]]
        direction, amounts = np.linalg.solve(basis, filling), np.linalg.solve(basis, demand)
        ratios = np.where(direction > 1e-9, amounts / np.maximum(direction, 1e-9), np.inf)
        basis[:, ratios.argmin()] = filling
    return list(zip(basis.T, np.linalg.solve(basis, demand)))


def pack_histogram(counts: dict[int, int], capacity: int = CAPACITY, groups: int = GROUPS) -> list[tuple[int, dict[int, int]]]:
    """Pack ``counts`` pieces of each length; returns (number of sequences, pieces of each length in each of them)."""
    left, bins = Counter({k: n for k, n in counts.items() if n}), []
    large = sorted((k for k in left if 4 * k > capacity and k < capacity), reverse=True)
    if large:
        share, group, filled = sum(left[k] for k in large) / groups, {}, 0
        for k in large:
            group.setdefault(int(filled / share), []).append(k)
            filled += left[k]
        members = list(group.values())
        sizes = np.array([m[0] for m in members])
        for filling, times in best_fillings(sizes, np.array([sum(left[k] for k in m) for m in members], float), capacity):
            times = int(times + 1e-6)
            places = [g for g, n in enumerate(filling) for _ in range(round(n))]
            while times > 0:
                content, room = Counter(), capacity
                for nth, g in enumerate(places, 1):
                    among = members[g] if nth < len(places) else left
                    fit = max((k for k in among if k <= room and left[k] > content[k]), default=None)
                    if fit:
                        content[fit] += 1
                        room -= fit
                if not content:
                    break
                same = min(times, *(left[k] // n for k, n in content.items()))
                left.subtract({k: n * same for k, n in content.items()})
                bins.append((same, dict(content)))
                times -= same
    return fill_best(bins, left, capacity)


def fill_best(bins: list[tuple[int, dict[int, int]]], left: Counter, capacity: int) -> list[tuple[int, dict[int, int]]]:
    """Put the pieces of ``left``, the longest first, where they leave the least room; opens sequences if need be.

    Sequences of equal contents are handled together.
    """
    room = sorted((capacity - sum(k * n for k, n in content.items()), i) for i, (_, content) in enumerate(bins))
    bins = list(bins)

    def add(times: int, content: dict[int, int]) -> None:
        if times:
            bins.append((times, content))
            insort(room, (capacity - sum(k * n for k, n in content.items()), len(bins) - 1))

    for length in sorted(left, reverse=True):
        count = left[length]
        while count > 0:
            at = bisect_left(room, (length, -1))
            free, i = room.pop(at) if at < len(room) else (capacity, None)
            times, content = (count, {}) if i is None else bins[i]
            each = min(free // length, count)
            full = min(times, count // each)
            if i is not None:
                bins[i] = (0, content)
                add(times - full, content)
            add(full, {**content, length: content.get(length, 0) + each})
            count -= full * each
    return [(times, content) for times, content in bins if times]


def pack_documents(docs: DataFrame, rank_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Place every document of ``docs`` (``doc_id``, ``text``) into sequences of at most ``capacity`` tokens.

    Returns one row for each piece: doc_id, piece, start (ids of its document before it), length, ids_crc32,
    sequence_id and offset.  NULL and empty texts are an end mark alone; repeated rows are packed as often as
    they occur.
    """
    rows = stored_pieces(token_pieces(docs, rank_file, capacity))
    counts = {r[0]: r[1] for r in rows.groupBy("length").count().collect()}
    runs, first = [], 0  # the ranks of a length that go to sequences of equal contents
    ranks = Counter()
    for times, content in pack_histogram(counts, capacity):
        offset = 0
        for length, each in content.items():
            runs.append((length << 44 | ranks[length], first, each, offset))
            ranks[length] += times * each
            offset += length * each
        first += times
    runs = np.array(sorted(runs), "int64").reshape(-1, 4)

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            key = frame["length"].to_numpy() << 44 | frame.pop("rank").to_numpy()
            start, sequence, each, offset = runs[np.searchsorted(runs[:, 0], key, "right") - 1].T
            frame["sequence_id"] = sequence + (key - start) // each
            frame["offset"] = offset + (key - start) % each * frame["length"]
            yield frame

    ranked = number_rows(rows, ["length"], ["doc_id", "piece"], "rank")
    return ranked.select("doc_id", "piece", "start", "length", "ids_crc32", "rank").mapInPandas(place, PLACES)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole ``documents`` table packed into sequences of 2,048 tokens, with the vocabulary in TOKENIZER_DIR."""
    return pack_documents(load(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
