"""Two vocabularies aligned over a corpus: which of their tokens cover the same bytes, and how often.

Both encode every text.  Where a token of each ends at the same byte, a group of tokens that say the same ends;
two tokens whose bytes overlap are linked.  How often a pair of ids is linked in the whole corpus is counted
outside memory:

1. Documents are read in chunks.  The records of a chunk (pair, document, links) are dealt out by the second
   side's id, and each part is stored as a sorted, compressed run: its pairs with their counts, and apart from
   them the documents behind.
2. Runs of a part are merged over a heap, a limited number at a time, until one is left.  Its order is that of
   the second side, so that the highest count of an id is known as soon as the id has passed.
3. Each run then meets the counts of its part once more and sends back what they add up to for its documents.

A pair that is everywhere has one entry in each run, and its documents stay spread over the runs.
"""

from __future__ import annotations

import hashlib
import heapq
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tallyframe.llm.byte_tokens import ByteTokens
from tallyframe.session import checkpointed
from tallyframe.sources.tables import load

PARTS = 32
LINKS_IN_CHUNK = 1_500_000
FAN_IN = 64
COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
STORED = "chunk long, place int, doc_id long, " + ", ".join(f"{c} long" for c in COUNTS) + ", groups_sha256 string, part int, pairs binary, documents binary"


def packed(*arrays: np.ndarray) -> bytes:
    return zstandard.compress(b"".join(a.tobytes() for a in arrays), 1)


def unpacked(data: bytes, *kinds: str) -> list[np.ndarray]:
    """Arrays of equal length, as ``packed`` was given them."""
    raw = zstandard.decompress(data)
    sizes = [np.dtype(k).itemsize for k in kinds]
    n = len(raw) // sum(sizes)
    return [np.frombuffer(raw, kind, n, n * sum(sizes[:i])) for i, kind in enumerate(kinds)]


class Aligner:
    """Groups and links of one text between a byte-level vocabulary (A) and one of pieces (B)."""

    def __init__(self, rank_file: str, piece_file: str):
        self.a, self.b = ByteTokens(rank_file), SentencePieceProcessor(model_file=piece_file)
        self.width = max(self.a.ranks.values()) + 1
        self.bytes_a = [b""] * self.width
        for token, i in self.a.ranks.items():
            self.bytes_a[i] = token
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))]
        self.size_a, self.size_b = (np.array(list(map(len, t))) for t in (self.bytes_a, self.bytes_b))
        # Each id as text, within a group and at its end.
        self.said = [f"{i}{mark}" for n, end in ((self.width, "|"), (len(self.bytes_b), ";")) for i in range(n) for mark in (",", end)]

    def align(self, text: str) -> tuple[tuple, np.ndarray]:
        """Numbers of A tokens, B tokens, groups and links, the groups' hash, and the pair (B id * width + A id) of each link.

        Texts that either vocabulary doesn't give back byte for byte have no tokens.
        """
        whole = " " + text
        a, b = self.a.ids(whole), self.b.encode(text)
        raw = whole.encode()
        if not text or b"".join([self.bytes_a[i] for i in a]) != raw or b"".join([self.bytes_b[i] for i in b]) != raw:
            return (0, 0, 0, 0, ""), np.zeros(0, "int64")
        a, b = np.array(a), np.array(b)
        end_a, end_b = np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b])
        shared = np.zeros(len(raw) + 1, "int8")
        shared[end_a] = 1
        shared[end_b] += 2
        ends = np.flatnonzero(shared)
        groups = np.cumsum(shared == 3)  # how many groups have ended up to each byte
        closes_a, closes_b = shared[end_a] == 3, shared[end_b] == 3
        order = np.argsort(np.concatenate([2 * (groups[end_a] - closes_a), 2 * (groups[end_b] - closes_b) + 1]), kind="stable")
        codes = np.concatenate([2 * a + closes_a, 2 * (self.width + b) + closes_b])[order]
        said = "".join([self.said[c] for c in codes.tolist()])[:-1]
        pairs = b[np.searchsorted(end_b, ends)] * self.width + a[np.searchsorted(end_a, ends)]
        return (len(a), len(b), int(groups[-1]), len(ends), hashlib.sha256(said.encode()).hexdigest()), pairs


@lru_cache(1)
def aligner(rank_file: str, piece_file: str) -> Aligner:
    """One for each Python worker."""
    return Aligner(rank_file, piece_file)


def chunk_runs(chunk: int, pairs: list[np.ndarray], width: int, parts: int) -> pd.DataFrame:
    """The links of a chunk's documents as one sorted run for each part."""
    place = np.repeat(np.arange(len(pairs)), list(map(len, pairs)))
    records, links = np.unique(np.concatenate(pairs) << 24 | place, return_counts=True)
    pair, place = records >> 24, (records & 0xFFFFFF).astype("uint32")
    part_of, rows = pair // width % parts, []
    for part in np.unique(part_of):
        own = part_of == part
        ids, first, documents = np.unique(pair[own], return_index=True, return_counts=True)
        n = links[own].astype("uint32")
        rows.append((chunk, part, packed(ids, np.add.reduceat(n.astype("int64"), first), documents.astype("uint32")), packed(place[own], n)))
    return pd.DataFrame(rows, columns=["chunk", "part", "pairs", "documents"])


def merged(frame: pd.DataFrame) -> pd.DataFrame:
    """The runs of ``frame`` as one: a heap gives their pairs in order, and equal ones are added up."""
    if len(frame) > 1:
        runs = [zip(ids.tolist(), n.tolist()) for ids, n in (unpacked(p, "i8", "i8", "u4")[:2] for p in frame["pairs"])]
        total = [(pair, sum(n for _, n in same)) for pair, same in groupby(heapq.merge(*runs), itemgetter(0))]
        ids, n = np.array(total, "int64").T
        pairs = packed(ids, n, np.zeros(len(ids), "u4"))
    else:
        pairs = frame["pairs"].iloc[0]
    return pd.DataFrame({"part": frame["part"].iloc[:1], "chunk": frame["group"].iloc[:1], "pairs": [pairs]})


def sent_back(runs: pd.DataFrame, counts: pd.DataFrame, width: int) -> pd.DataFrame:
    """What the counts of a part add up to for the documents of each run: links whose count is their B id's highest, and all counts."""
    rows = []
    if len(runs):
        ids, total, _ = unpacked(counts["pairs"].iloc[0], "i8", "i8", "u4")
        _, first, pairs_of_id = np.unique(ids // width, return_index=True, return_counts=True)
        best = total == np.repeat(np.maximum.reduceat(total, first), pairs_of_id)
        for chunk, pairs, documents in zip(runs["chunk"], runs["pairs"], runs["documents"]):
            own, _, behind = unpacked(pairs, "i8", "i8", "u4")
            place, links = unpacked(documents, "u4", "u4")
            at = np.repeat(np.searchsorted(ids, own), behind)
            n_best, count_sum = np.zeros((2, place.max() + 1), "int64")
            np.add.at(n_best, place, links * best[at])
            np.add.at(count_sum, place, links * total[at])
            rows.append((chunk, n_best, count_sum))
    return pd.DataFrame(rows, columns=["chunk", "n_best", "count_sum"])


def with_sums(documents: pd.DataFrame, parts: pd.DataFrame) -> pd.DataFrame:
    """The documents of a chunk with what all parts sent back for them."""
    sums = np.zeros((2, int(documents["place"].max()) + 1), "int64")
    for total, column in zip(sums, ("n_best", "count_sum")):
        for part in parts[column]:
            total[:len(part)] += part
    place = documents["place"].to_numpy()
    return documents.assign(n_best=sums[0][place], count_sum=sums[1][place])[["doc_id", *COUNTS, "n_best", "count_sum", "groups_sha256"]]


def align_tokens(docs: DataFrame, rank_file: str, piece_file: str, parts: int = PARTS, links_in_chunk: int = LINKS_IN_CHUNK,
                 fan_in: int = FAN_IN) -> DataFrame:
    """How the tokens of both vocabularies line up in every row of ``docs`` (``doc_id``, ``text``).

    Returns doc_id, n_a and n_b (tokens), n_groups, n_links, n_best (links whose pair is the commonest of its B
    id in the corpus), count_sum (of the links' pairs) and groups_sha256.  NULL and empty texts, and texts that a
    vocabulary changes, have zeros and an empty hash.  Repeated rows count as often as they occur.
    """
    stored = checkpointed(docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        lambda frames: chunks(frames, aligner(rank_file, piece_file), parts, links_in_chunk), STORED))
    runs = stored.where("part IS NOT NULL")
    width = aligner(rank_file, piece_file).width
    number = runs.select(F.count_distinct("chunk")).first()[0]

    def in_groups(df: DataFrame, groups: int) -> DataFrame:
        return df.withColumn("group", F.pmod(F.xxhash64("chunk"), F.lit(groups)))

    groups = first_groups = max(1, -(-number // fan_in))
    counts = runs.select("part", "chunk", "pairs")
    while True:
        counts = in_groups(counts, groups).groupBy("part", "group").applyInPandas(merged, "part int, chunk long, pairs binary")
        if groups == 1:
            break
        groups = -(-groups // fan_in)
    counts = counts.select("part", "pairs", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(first_groups - 1).cast("long"))).alias("group"))
    sums = (in_groups(runs.select("part", "chunk", "pairs", "documents"), first_groups).groupBy("part", "group")
            .cogroup(counts.groupBy("part", "group"))
            .applyInPandas(lambda own, all_: sent_back(own, all_, width), "chunk long, n_best array<long>, count_sum array<long>"))
    documents = stored.where("part IS NULL").select("chunk", "place", "doc_id", *COUNTS, "groups_sha256")
    return documents.groupBy("chunk").cogroup(sums.groupBy("chunk")).applyInPandas(
        with_sums, "doc_id long, " + ", ".join(f"{c} long" for c in [*COUNTS, "n_best", "count_sum"]) + ", groups_sha256 string")


def chunks(frames: Iterator[pd.DataFrame], both: Aligner, parts: int, links_in_chunk: int) -> Iterator[pd.DataFrame]:
    """Documents in chunks of about ``links_in_chunk`` links: a row for each document, and one for each run."""
    chunk, rows, pairs, links = TaskContext.get().partitionId() << 32, [], [], 0

    def written() -> pd.DataFrame:
        found = pd.DataFrame(rows, columns=["doc_id", *COUNTS, "groups_sha256"]).astype({"doc_id": "Int64"})
        found = found.assign(chunk=chunk, place=np.arange(len(rows)))
        return pd.concat([found, chunk_runs(chunk, pairs, both.width, parts)]).astype(
            {c: "Int64" for c in ["place", "part", *COUNTS]})[[f.split()[0] for f in STORED.split(", ")]]

    for frame in frames:
        for doc_id, text in zip(frame["doc_id"].astype("Int64"), frame["text"]):
            found, own = both.align(text or "")
            rows.append((doc_id, *found))
            pairs.append(own)
            links += len(own)
            if links >= links_in_chunk or len(rows) == 1 << 20:
                yield written()
                chunk, rows, pairs, links = chunk + 1, [], [], 0
    if rows:
        yield written()


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole ``documents`` table, with the vocabularies in TOKENIZER_DIR."""
    return align_tokens(load(spark, tables_dir, "documents"), *(
        os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")))
