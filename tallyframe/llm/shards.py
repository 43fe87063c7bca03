"""Even shards of a corpus, equal texts together.

Texts are ordered by their CRC-32.  Its upper 16 bits cut that order into at most 65,536 atoms, which no
shard boundary splits; one partial aggregate gives their sizes, and only these come to the driver, however
large the corpus is.  A binary search over the capacity of a shard finds the smallest one with which the
atoms, in order, fit the given number of shards; the order is then cut within that capacity, as near to equal
sizes as it allows.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.numbering import number_rows, stored_pieces
from tallyframe.sources.tables import load

SHARDS = 16


def even_cuts(sizes: Sequence[int], shards: int) -> list[int]:
    """First atom of each shard after the first, so that the largest shard is as small as the order allows.

    A cut equal to ``len(sizes)`` leaves the shards after it empty.
    """
    ends = [0, *accumulate(sizes)]
    total = ends[-1]

    def reach(start: int, capacity: int) -> int:
        return bisect_right(ends, ends[start] + capacity) - 1

    def nearest(goal: int) -> int:
        at = bisect_left(ends, goal)
        return at - 1 if at and goal - ends[at - 1] < ends[at] - goal else at

    low, high = max([0, *sizes, -(-total // shards)]), total
    while low < high:
        middle, at = (low + high) // 2, 0
        for _ in range(shards):
            at = reach(at, middle)
        low, high = (low, middle) if at == len(sizes) else (middle + 1, high)
    earliest = [len(sizes)]  # where each shard may start at the earliest, so that the rest still fits
    for _ in range(shards - 1):
        earliest.append(bisect_left(ends, ends[earliest[-1]] - low))
    cuts = [0]
    for k, least in zip(range(1, shards), reversed(earliest[1:])):
        done = ends[cuts[-1]]
        even = nearest(done + (total - done) // (shards - k + 1))
        cuts.append(max(least, min(even, reach(cuts[-1], low))))
    return cuts[1:]


def shard_of_atoms(sizes: dict[int, int], shards: int) -> dict[int, int]:
    """Shard of each atom.  An atom above its fair share gets a shard of its own; the others share the rest evenly."""
    rest, alone = dict(sorted(sizes.items())), {}
    while rest and len(alone) < shards - 1 and max(rest.values()) * (shards - len(alone)) > sum(rest.values()):
        atom = max(rest, key=rest.get)
        alone[atom] = len(alone)
        del rest[atom]
    cuts = even_cuts(list(rest.values()), shards - len(alone))
    return alone | {atom: len(alone) + bisect_right(cuts, i) for i, atom in enumerate(rest)}


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Shard and place of every row of ``docs`` (``doc_id``, ``text``); equal texts share a shard.

    The size of a row is its text's UTF-8 bytes and one more; NULL counts as the empty text.  Returns doc_id,
    size, text_crc32, shard (from 0) and slot (from 0 without gaps within the shard).  An empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored_pieces(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")))
    atom = F.shiftright("text_crc32", 16).cast("int")
    sizes = {r[0]: r[1] for r in rows.groupBy(atom.alias("atom")).agg(F.sum("size")).collect()}
    shard, last = F.lit(0), 0
    for first, to in sorted(shard_of_atoms(sizes, shards).items()):
        if to != last:
            shard, last = F.when(atom >= first, to).otherwise(shard), to
    return number_rows(rows.withColumn("shard", shard), ["shard"], ["doc_id", "text_crc32"], "slot")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole ``documents`` table in shards 0 to 15 of near-equal bytes."""
    placed = shard_documents(load(spark, tables_dir, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
