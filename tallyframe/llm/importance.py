"""Documents drawn from a corpus so that they resemble a target text collection.

Runs of one to three words, hashed into a fixed number of buckets, describe corpus and target.  A bucket gains
weight by how much commoner it is in the target, and a document's weight is the sum over its runs.  Gumbel noise
derived from ``doc_id`` turns the highest scores into a draw without replacement.

Where the draw ends is found by weighted median-of-medians selection on narrow keys: every partition names a
median of what remains of it, and their median, weighted by how much remains, has at least an eighth of all
remaining keys on either side, so each step discards that much or more.  Only the winners are sorted.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators.ranking import row_number_in_group
from tallyframe.session import checkpointed
from tallyframe.sources.tables import load

BUCKETS = 10_000
LEAST_WORDS = 20
PERCENT = 5
SEED = 42
# Digits, small letters and everything beyond ASCII, as UTF-8.
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
KEY = ["behind", "id", "row"]
LAST_ID = (1 << 63) - 1
FEW = 1000


def word_runs(text: str | None) -> tuple[np.ndarray, int]:
    """Bucket of every run of one, two and three words of a whole text, and how many words it has.  Only A to Z are lower-cased."""
    words = WORD.findall((text or "").encode().lower())
    spaced = [b" " + w for w in words]
    one = list(map(crc32, words))
    two = list(map(crc32, spaced[1:], one))
    three = list(map(crc32, spaced[2:], two))
    return np.array(one + two + three, "int64") % BUCKETS, len(words)


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How often each bucket occurs in all of ``text``.  Every task sends one sum for each bucket."""
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(BUCKETS, "int64")
        for frame in frames:
            for text in frame["text"]:
                total += np.bincount(word_runs(text)[0], minlength=BUCKETS)
        yield pd.DataFrame({"bucket": np.flatnonzero(total), "n": total[total > 0]})

    counts = np.zeros(BUCKETS, "int64")
    for bucket, n in texts.select("text").mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much commoner each bucket is in the target, rounded down."""
    s, t = float(corpus.sum()) + BUCKETS, float(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((b + 1.0) * s / ((a + 1.0) * t))) for a, b in zip(corpus, target)], "int64")


def noise(doc_id: int | None, seed: int) -> int:
    """Gumbel noise of a document, in thousandths."""
    drawn = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 4294967296)))


def scored(docs: DataFrame, gains: np.ndarray, seed: int = SEED) -> DataFrame:
    """doc_id, n_features, weight, score and number of words of every row of ``docs``."""
    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for doc_id, text in zip(frame["doc_id"].astype("Int64").astype(object), frame["text"]):
                runs, words = word_runs(text)
                weight = int(gains[runs].sum())
                rows.append((len(runs), weight, weight + noise(None if pd.isna(doc_id) else doc_id, seed), words))
            out = pd.DataFrame(rows, columns=["n_features", "weight", "score", "words"])
            out.insert(0, "doc_id", frame["doc_id"].astype("Int64").to_numpy())
            yield out.astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        score, "doc_id long, n_features long, weight long, score long, words long")


def weighted_median(found: list[tuple[tuple, int]]) -> tuple:
    """The first key, in order, up to which half of all weight lies."""
    found = sorted(found)
    ends = list(accumulate(n for _, n in found))
    return found[bisect_left(ends, ends[-1] / 2)][0]


def partition_medians(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A median of the partition's keys, by the medians of its batches, and how many keys there are."""
    found = []
    for frame in frames:
        if len(frame):
            order = np.lexsort([frame[k] for k in reversed(KEY)])
            found.append((tuple(int(frame[k].iloc[order[(len(frame) - 1) // 2]]) for k in KEY), len(frame)))
    if found:
        yield pd.DataFrame([(*weighted_median(found), sum(n for _, n in found))], columns=[*KEY, "size"])


def nth_key(keys: DataFrame, n: int, few: int = FEW) -> tuple:
    """The ``n``-th smallest of the distinct ``keys``, exactly.

    Keys are stored anew whenever few of the stored ones remain, so that all steps together read a few times
    the table.  The last ``few`` are sorted where they are counted.
    """
    schema = ", ".join(f"{k} long" for k in [*KEY, "size"])
    key = F.struct(*KEY)
    remaining, stored = keys, keys.count()
    size = stored
    while size > few:
        pivot = weighted_median([(tuple(r[:-1]), r[-1]) for r in remaining.mapInPandas(partition_medians, schema).collect()])
        up_to = key <= F.struct(*[F.lit(v).cast("long").alias(k) for k, v in zip(KEY, pivot)])
        covered = remaining.where(up_to).count()
        if covered >= n:
            remaining, size = remaining.where(up_to), covered
        else:
            remaining, size, n = remaining.where(~up_to), size - covered, n - covered
        if size * 8 < stored:
            remaining, stored = checkpointed(remaining), size
    return tuple(sorted(remaining.collect())[n - 1])


def resemble(docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """Draw ``percent`` of the rows of ``docs`` (``doc_id``, ``text``) with ``least_words`` or more, to resemble ``target`` (``text``).

    Returns every row's doc_id, n_features, weight, score and rank: 1, 2, ... by descending score, ties to the
    smaller ``doc_id``, NULL for rows not drawn.  NULL and empty texts have no features, weigh 0 and are never
    drawn; a NULL ``doc_id`` comes last among ties; rows that repeat another are drawn as rows of their own.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    rows = checkpointed(scored(docs, gains, seed).select(
        "*", (-F.col("score")).alias("behind"), F.coalesce("doc_id", F.lit(LAST_ID)).alias("id"),
        F.monotonically_increasing_id().alias("row")))
    fit = F.col("words") >= least_words
    wanted = percent * rows.where(fit).count() // 100
    drawn: Column = F.lit(False)
    if wanted:
        last = nth_key(rows.where(fit).select(*KEY), wanted)
        drawn = fit & (F.struct(*KEY) <= F.struct(*[F.lit(v).cast("long").alias(k) for k, v in zip(KEY, last)]))
    result = ["doc_id", "n_features", "weight", "score"]
    winners = row_number_in_group(rows.where(drawn), [], KEY, "rank").select(*result, F.col("rank").cast("long"))
    return winners.unionByName(rows.where(~drawn).select(*result, F.lit(None).cast("long").alias("rank")))


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole ``documents`` table, with a twentieth drawn to resemble ``benchmark``."""
    return resemble(load(spark, tables_dir, "documents"), load(spark, tables_dir, "benchmark"))
