"""Passages that several documents, or one document twice, contain, removed from all places but the first.

Every sentence opens one run of sentences and closes another: the shortest ones of at least two sentences and
25 words.  The hash of each run meets its equals from the whole corpus; the run that comes first in the order of
``doc_id`` stays, and the sentences of all others go.  Long sentences are cut into parts that count as sentences,
of at most 24 words, at places that depend on the words around them only.  A passage of 50 words or more is covered
whole, as each of its sentences opens or closes a run within it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.llm.numbering import packed_rows
from tallyframe.sources.tables import load

SENTENCES = 2
WORDS = 25
BASE = 0x9E3779B97F4A7C15
LONGEST = 23  # words of a part; fewer than WORDS, so that no run is a single part
# A sentence ends at its mark, any other symbol but a comma, or a line break; where a passage was pasted in, also
# between a comma, a number or a word in lower case and a capital.
BOUNDARY = re.compile(r"\n\s*| (?:(?<=[^\w\s,] )|(?<=[a-zà-öø-ÿß\d,] )(?=[A-ZÀ-ÖØ-Þ]))")


def sentence_starts(text: str) -> list[int]:
    starts = [0, *(m.end() for m in BOUNDARY.finditer(text) if 0 < m.end() < len(text))]
    return sorted({*starts, *cuts_within(text, starts)}) if text.count(" ") > LONGEST else starts


def cuts_within(text: str, starts: list[int]) -> list[int]:
    """Where to cut long sentences: within any ``LONGEST`` words in a row, before the one whose hash with its next is smallest."""
    words = text.split(" ")
    at = np.cumsum([0, *(len(w) + 1 for w in words)])[:-1]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), "uint64", len(words))
    pairs = hashes[:-1] * np.uint64(BASE) + hashes[1:]
    sentence = np.searchsorted(starts, at, "right")
    first = np.flatnonzero(sentence[LONGEST:] == sentence[:-LONGEST]) + 1
    best = first
    for ahead in range(1, LONGEST - 2):  # the last word may run on into the next line
        best = np.where(pairs[first + ahead] < pairs[best], first + ahead, best)
    return at[np.unique(best)].tolist()


def runs(text: str, sentences: int = SENTENCES, words: int = WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first and last sentence of every run."""
    starts = sentence_starts(text)
    said = [text[a:b].strip() for a, b in zip(starts, [*starts[1:], len(text)])]
    total = np.cumsum([0, *(s.count(" ") + bool(s) for s in said)])
    n = np.arange(len(said))
    close = np.maximum(np.searchsorted(total, total[:-1] + words), n + sentences) - 1  # of the run that n opens
    open_ = np.minimum(np.searchsorted(total, total[1:] - words, "right"), n + 2 - sentences) - 1  # of the one it closes
    spans = np.unique(np.concatenate([(n << 32 | close)[close < len(said)], (open_ << 32 | n)[open_ >= 0]]))
    first, last = spans >> 32, spans & 0xFFFFFFFF
    # Sentences are the digits of a number; the part of it that a run fills, moved to the front, is the run's hash.
    up, down = (np.multiply.accumulate(np.full(len(said) + 1, x, "uint64")) for x in (BASE, pow(BASE, -1, 1 << 64)))
    digits = np.fromiter(map(xxhash.xxh64_intdigest, said), "uint64", len(said)) * up[:-1]
    ends = np.concatenate([np.zeros(1, "uint64"), np.cumsum(digits, dtype="uint64")])
    return ((ends[last + 1] - ends[first]) * down[first]).view("int64"), first.astype("int32"), last.astype("int32")


def without_sentences(text: str, gone: list[tuple[int, int]]) -> str:
    starts = [*sentence_starts(text), len(text)]
    covered = {i for a, b in gone for i in range(a, b + 1)}
    return "".join(text[starts[i]:starts[i + 1]] for i in range(len(starts) - 1) if i not in covered).strip()


def batch_runs(frame: pd.DataFrame) -> pd.DataFrame:
    """Runs of the texts in ``frame``.  Those that stand in it before are ``gone`` already, under a number of their own.

    So a passage that is everywhere sends one row a batch to where its runs meet.
    """
    found = [runs(text or "") for text in frame["text"]]
    row = np.repeat(np.arange(len(frame)), [len(r[0]) for r in found])
    run, first, last = (np.concatenate([r[i] for r in found]) if found else np.zeros(0, "int64") for i in range(3))
    owner, text_hash, span = frame["id"].to_numpy()[row], frame["hash"].to_numpy()[row], first.astype("int64") << 32 | last
    order = np.lexsort((span, text_hash, owner, run))
    run, owner, text_hash, span = run[order], owner[order], text_hash[order], span[order]
    again = np.concatenate([np.zeros(min(len(run), 1), bool), run[1:] == run[:-1]])
    # A repeated row is the same document, so its runs are where the first one's are.
    begins = np.maximum.accumulate(np.where(again, 0, np.arange(len(run))))
    gone = again & ~((owner == owner[begins]) & (text_hash == text_hash[begins]) & (span == span[begins]))
    own = (owner.astype("uint64") * np.uint64(BASE) + span.astype("uint64")).view("int64")
    return pd.DataFrame({"run": np.where(gone, own, run), "id": owner, "hash": text_hash, "span": span, "gone": gone})


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id``, ``text`` and any others) without repeated passages, and ``runs_removed`` (in place of a column of that name).

    Texts without any stay as they are, NULL and empty ones too; a text that is repeated whole becomes empty.
    Rows that repeat both ``doc_id`` and text count as one document and are treated alike.
    """
    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield batch_runs(frame)

    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-1 << 63)).alias("id"), F.hash("text").alias("hash")
    found = docs.select(*key, "text").mapInPandas(find, "run long, id long, hash int, span long, gone boolean")
    place = F.struct("id", "hash", "span")
    gone = (found.withColumn("first", F.min(place).over(Window.partitionBy("run", "gone"))).where(F.col("gone") | (place != F.col("first")))
            .groupBy("id", "hash").agg(F.collect_set("span").alias("gone")))
    rewrite = F.udf(lambda text, gone: without_sentences(text, [(s >> 32, s & 0xFFFFFFFF) for s in gone]) if len(gone) else text, "string", useArrow=True)
    rows = packed_rows(docs).select("row", F.coalesce(F.col("id").cast("long"), F.lit(-1 << 63)).alias("id"), F.hash("row.text").alias("hash"))
    joined = rows.join(gone, ["id", "hash"], "left")
    text = F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(rewrite("row.text", F.coalesce("gone", F.array())))
    kept = joined.select(F.col("row").withField("text", text).alias("row"), F.coalesce(F.size("gone"), F.lit(0)).alias("removed"))
    return kept.select(F.col("row").withField("runs_removed", F.col("removed")).alias("row")).select("row.*")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole ``documents`` table without repeated passages."""
    return without_repeats(load(spark, tables_dir, "documents").select("doc_id", "text"))
