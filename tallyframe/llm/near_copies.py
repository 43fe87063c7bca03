"""Near copies: all documents whose word shingles have a Jaccard similarity of 0.8 or more.

A chosen-path join.  Each document samples a few of its shingles, shorter documents more of theirs; documents
that sampled the same one meet in a bucket.  Buckets above a limit are split again by freshly sampled shingles
of their members, down a path of shared choices, and small ones are compared pair by pair.  Passages that many
documents share fill a bucket at first, but unlike documents part on the next choices.  A bucket whose members
stay together is made of near copies, and is compared in blocks.  Several runs with other samples raise the
chance that a similar pair meets to the wanted recall.

Documents with equal shingle sets are one class throughout, however many there are.  A link counts in the first
bucket alone where its pair meets, so links are counted without ever listing them.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.numbering import rows_named
from tallyframe.operators.graph import connected_components
from tallyframe.session import checkpointed
from tallyframe.sources.tables import load

WORDS = 5
SIMILARITY = 0.8
RECALL = 0.999
CHOICES = 3
SAMPLE = 48
BUCKET = 2000
WORD = re.compile(r"\w+")


class WordHashes(dict):
    """64-bit hashes of words, kept for the words that come again, in about 20 MB."""

    def __missing__(self, word: str) -> int:
        if len(self) > 1 << 17:
            self.clear()
        self[word] = found = xxhash.xxh64_intdigest(word)
        return found


@lru_cache(1)
def word_hashes() -> WordHashes:
    return WordHashes()


def mixed(x: np.ndarray) -> np.ndarray:
    """Each 64-bit number scattered over the whole range."""
    for shift, factor in ((33, 0xFF51AFD7ED558CCD), (33, 0xC4CEB9FE1A85EC53), (33, 1)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x


def shingles(text: str | None, words: int = WORDS) -> np.ndarray:
    """Distinct hashes of every run of ``words`` words, without case or punctuation.

    A shorter text is one shingle; a text without words has none.
    """
    found = WORD.findall((text or "").lower())
    hashes = np.fromiter(map(word_hashes().__getitem__, found), "uint64", len(found))
    runs = max(len(hashes) - words + 1, min(len(hashes), 1))
    total = np.zeros(runs, "uint64")
    for i in range(min(words, len(hashes))):
        total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + runs]
    return np.unique(mixed(total))


def choose(tokens: np.ndarray, path: int) -> np.ndarray:
    """The chosen tokens of a set at a path, as the paths that lead on: ``CHOICES`` of them on average.

    Whether a token is chosen depends on the token, the path and the size of the set only, so alike sets
    make alike choices.
    """
    drawn = mixed(tokens.astype("uint64") ^ mixed(np.array([path & (1 << 64) - 1], "uint64")))
    return mixed(drawn[drawn < np.uint64(min(CHOICES / max(len(tokens), 1), 1 - 1e-9) * 2.0 ** 64)]).astype("int64")


def sampled(tokens: np.ndarray) -> np.ndarray:
    """``SAMPLE`` tokens of a set on average, the same ones of alike sets, from which paths past the first choose."""
    return tokens[mixed(tokens) <= np.uint64(min(SAMPLE / max(len(tokens), 1), 1 - 1e-9) * 2.0 ** 64)]


def runs_for(recall: float, similarity: float) -> int:
    """Runs after which a pair at the threshold has met with the given chance, however deep its path.

    ``missed`` is the chance that a branching process with as many children as the pair shares choices dies out.
    """
    missed = 0.0
    for _ in range(200):
        missed = math.exp(-similarity * CHOICES * (1 - missed))
    return math.ceil(math.log(1 - recall) / math.log(missed))


def links_within(sets: list[np.ndarray], paths: list[np.ndarray], bucket: int, threshold: float,
                 sides: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of ``sets`` at ``threshold`` that meet in ``bucket`` and in no bucket before it, each both ways.

    With ``sides``, only pairs across the two sides are looked at.
    """
    sizes, path_of = np.array([len(s) for s in sets]), np.repeat(np.arange(len(paths)), [len(p) for p in paths])
    flat = np.concatenate(paths)
    before = flat < bucket
    earlier, column = np.unique(flat[before], return_inverse=True)
    met = np.zeros((len(sets), len(earlier)), "float32")
    met[path_of[before], column] = 1
    rows = np.arange(len(sets))
    if len(earlier):  # pairs that both went through the commonest of them have met there
        rows = np.flatnonzero(met[:, met.sum(0).argmax()] == 0)
    owner = np.repeat(np.arange(len(sets)), sizes)
    values, token, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[token] > 1
    number = np.cumsum(times > 1) - 1
    owner, token = owner[shared], number[token[shared]]
    order = np.argsort(token, kind="stable")
    owner, token, common = owner[order], token[order], np.zeros((len(rows), len(sets)), "float32")
    for start in range(0, int(number[-1]) + 1 if len(number) else 0, 4096):
        part = slice(*np.searchsorted(token, [start, start + 4096]))
        has = np.zeros((len(sets), min(4096, int(number[-1]) + 1 - start)), "float32")
        has[owner[part], token[part] - start] = 1
        common += has[rows] @ has.T
    near = common >= threshold * (sizes[rows][:, None] + sizes[None] - common) - 1e-4
    near &= (met[rows] @ met.T == 0) & (rows[:, None] != np.arange(len(sets))[None])
    if sides is not None:
        near &= sides[rows][:, None] != sides[None]
    a, b = np.nonzero(near)
    a = rows[a]
    one_way = ~np.isin(b, rows)  # rows left out above are seen from the other end only
    return np.concatenate([a, b[one_way]]), np.concatenate([b, a[one_way]])


def least_linked(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``count`` members, the least member that links lead to."""
    label = np.arange(count)
    while True:
        new = label.copy()
        np.minimum.at(new, a, label[b])
        new = new[new]
        if (new == label).all():
            return label
        label = new


def compare(frame: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links of the buckets in ``frame``: per class with any, how many documents it is linked to and its group."""
    out = []
    for (bucket, block), part in frame.groupby(["bucket", "block"]):
        members, weight = part["class"].to_numpy(), part["members"].to_numpy()
        sides = part["side"].to_numpy() if part["side"].any() else None
        a, b = links_within(list(part["tokens"]), list(part["paths"]), bucket, threshold, sides)
        if len(a):
            label, links = least_linked(len(part), a, b), np.bincount(a, weight[b], len(part)).astype("int64")
            out += [(members[i], links[i], members[label[i]]) for i in np.flatnonzero(links)]
    return pd.DataFrame(out, columns=["class", "links", "with"])


def split_buckets(paths: DataFrame, samples: DataFrame, limit: int) -> DataFrame:
    """Follow (``bucket``, ``class``) down to buckets of at most ``limit``, or of sets that choices don't part.

    Returns bucket, class and size; buckets of one class are dropped.
    """
    def further(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            on = [choose(tokens, path) for path, tokens in zip(frame["bucket"], frame.pop("sample"))]
            yield frame.assign(next=on).explode("next").dropna().astype({"next": "int64"})

    done = []
    while True:
        sizes = paths.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
        sized = checkpointed(paths.join(sizes, "bucket"))
        done.append(sized.where(F.col("size") <= limit))
        large = sized.where(F.col("size") > limit)
        if large.isEmpty():
            break
        chosen = checkpointed(large.join(samples, "class").select("bucket", "size", "class", "sample")
                              .mapInPandas(further, "bucket long, size long, class binary, next long"))
        alike = (chosen.groupBy("bucket", "size", "next").agg(F.count(F.lit(1)).alias("_n")).where("2 * _n > size")
                 .select("bucket").distinct())
        done.append(large.join(alike, "bucket", "left_semi"))
        paths = chosen.join(alike, "bucket", "left_anti").select(F.col("next").alias("bucket"), "class").distinct()
    leaves = done[0]
    for more in done[1:]:
        leaves = leaves.unionByName(more)
    return leaves


def several_meetings(leaves: DataFrame) -> DataFrame:
    """``leaves`` without what can't add a link.

    A similar pair shares most of its choices and so meets again and again: a class that meets others once only
    is like none of them.  Of buckets with the same members, one is enough.
    """
    often = leaves.groupBy("class").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("class")
    leaves = checkpointed(leaves.drop("size").join(often, "class", "left_semi"))
    alike = leaves.groupBy("bucket").agg(F.count(F.lit(1)).alias("size"), F.sum(F.xxhash64("class").cast("decimal(38)")).alias("_sum"))
    kept = alike.where("size > 1").groupBy("size", "_sum").agg(F.min("bucket").alias("bucket")).drop("_sum")
    return checkpointed(leaves.join(kept, "bucket"))


def near_copy_groups(docs: DataFrame, threshold: float = SIMILARITY, recall: float = RECALL, words: int = WORDS,
                     limit: int = BUCKET) -> DataFrame:
    """One row for each row of ``docs`` (``doc_id``, ``text``) with the group of near copies that it belongs to.

    Returns doc_id, group_id (smallest ``doc_id`` of all documents that links join, directly or over others),
    group_size, links (other documents at ``threshold`` or more), kept (true for the document that ``group_id``
    names) and text_hash.  NULL, empty and other texts without words are alone.  Repeated rows count as copies.
    """
    runs = runs_for(recall, threshold)

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            sets = [shingles(text, words) for text in frame.pop("text")]
            frame["paths"] = [np.concatenate([choose(s, run) for run in range(runs)]) for s in sets]
            frame["class"] = [blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
            frame["sample"] = [(sampled(s) >> np.uint64(32)).astype("uint32").view("int32") for s in sets]
            frame["tokens"] = [(s >> np.uint64(32)).astype("uint32").view("int32") for s in sets]
            yield frame.astype({"doc_id": "Int64"})
        word_hashes().clear()

    read_rows = checkpointed(docs.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), F.monotonically_increasing_id().alias("row"), "text",
    ).mapInPandas(read, "doc_id long, text_hash long, row long, class binary, paths array<long>, sample array<int>, tokens array<int>"))
    rows = read_rows.drop("tokens")
    known = rows.where(F.col("class").isNotNull())
    classes = checkpointed(known.groupBy("class").agg(
        F.count(F.lit(1)).alias("members"), F.min(F.struct("doc_id", "text_hash")).alias("first"), F.min("row").alias("row")))
    known = known.join(classes.select("row"), "row", "left_semi")
    leaves = split_buckets(known.select("class", F.explode("paths").alias("bucket")), known.select("class", "sample"), limit)
    leaves = several_meetings(checkpointed(leaves))
    met = leaves.groupBy("class").agg(F.sort_array(F.collect_set("bucket")).alias("paths")).join(classes.drop("first"), "class")
    sets = read_rows.select("row", "tokens").join(met, "row").drop("row")
    blocks = F.ceil(F.col("size") / limit).cast("int")
    own = F.pmod(F.xxhash64("class"), blocks).cast("int")
    # A bucket of one block is compared as it is; of more, each block meets itself and every other one.
    pairs = F.when(blocks == 1, F.array(F.struct(F.lit(0).alias("block"), F.lit(0).alias("side")))).otherwise(
        F.transform(F.sequence(F.lit(0), blocks - 1), lambda other: F.struct(
            (F.least(own, other) * blocks + F.greatest(own, other)).alias("block"), (own > other).cast("int").alias("side"))))
    task = F.when(F.col("size") > 50, F.xxhash64("bucket", "block")).otherwise(F.pmod("bucket", F.lit(4096)))
    placed = leaves.select("bucket", "class", "size", F.inline(pairs)).join(sets, "class").withColumn("task", task)
    links = checkpointed(placed.groupBy("task").applyInPandas(
        lambda frame: compare(frame, threshold), "class binary, links long, with binary"))
    joined = connected_components(classes.select(F.col("class").alias("node")), links.select(
        F.col("class").alias("node"), F.col("with").alias("key")))
    groups = (joined.withColumnRenamed("node", "class").join(classes, "class")
              .join(links.groupBy("class").agg(F.sum("links").alias("links")), "class", "left"))
    heads = groups.groupBy("label").agg(F.min("first").alias("_head"), F.sum("members").alias("group_size"))
    groups = groups.join(heads, "label").select(
        "class", "_head", "group_size", (F.coalesce("links", F.lit(0)) + F.col("members") - 1).alias("links"))
    head = F.coalesce("_head", F.struct("doc_id", "text_hash"))
    return rows.select("doc_id", "text_hash", "class").join(groups, "class", "left").select(
        "doc_id", head["doc_id"].alias("group_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce("links", F.lit(0)).alias("links"), (head == F.struct("doc_id", "text_hash")).alias("kept"), "text_hash")


def without_near_copies(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one document of each group of near copies, that with the smallest ``doc_id``; columns unchanged."""
    return rows_named(docs, near_copy_groups(docs, **options).where("kept"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near copies in the whole ``documents`` table."""
    return near_copy_groups(load(spark, tables_dir, "documents")).drop("text_hash")
