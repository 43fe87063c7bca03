"""Records of CSV files whose quoted values may hold line breaks; each file is read by many tasks.

Spark splits a text file at line breaks, so a split may begin inside a quoted value.  A first pass tells for each split
whether a value is open at its end, both if one was open at its start and if none was.  Chained over the splits of a
file, that tells how each of them begins, and a second pass puts the lines together into records.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# What a text is of its record: all of it, a later part, the first part, or the first part of the header.
WHOLE, LATER, FIRST, HEADER = range(4)


def ends_open(line: bytes, is_open: bool) -> bool:
    """Whether a quoted value is open at the end of ``line``, given whether one is at its start.

    A quote opens a value only as the first character of a field, so that a stray one further on changes nothing.
    """
    at = 0
    if not is_open and line.startswith(b'"'):
        is_open, at = True, 1
    while True:
        if is_open:
            at = line.find(b'"', at)
            while at >= 0 and line[at + 1:at + 2] == b'"':
                at = line.find(b'"', at + 2)
            if at < 0:
                return True
        at = line.find(b',"', at)
        if at < 0:
            return False
        is_open, at = True, at + 2


def _split_ends(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    ends: dict[tuple[str, int], tuple[bool, bool]] = {}
    for batch in batches:
        for file, start, line in zip(batch["file"], batch["start"], batch["line"]):
            closed, opened = ends.get((file, start), (False, True))
            ends[file, start] = ends_open(line, closed), ends_open(line, opened)
    yield pd.DataFrame([(*split, *end) for split, end in ends.items()], columns=["file", "start", "if_closed", "if_open"])


def csv_records(spark: SparkSession, paths: Sequence[str], newline: str = "\n") -> DataFrame:
    """The text of every record below the header, with the name of its ``file``; empty lines are no records.

    ``paths`` are files of one folder, and ``newline`` is what ends their lines: a line feed, a carriage return or both.
    Within values, it becomes a line feed.
    """
    text = F.regexp_replace("value", r"\r\z", "") if newline == "\r\n" else F.col("value")
    lines = spark.read.option("lineSep", newline[-1]).text(list(paths)).select(
        F.col("_metadata.file_name").alias("file"), F.col("_metadata.file_block_start").alias("start"), text.cast("binary").alias("line"))
    quoted = lines.where(F.contains("line", F.lit(b'"')))
    states: dict[str, list[tuple[int, bool]]] = {}
    for file, start, if_closed, if_open in sorted(quoted.mapInPandas(_split_ends, "file string, start long, if_closed boolean, if_open boolean").collect()):
        known = states.setdefault(file, [])
        known.append((start, if_open if known and known[-1][1] else if_closed))

    def put_together(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        split, held, is_open, part, found = None, [], False, FIRST, []
        for batch in batches:
            for file, start, line in zip(batch["file"], batch["start"], batch["line"]):
                if split != (file, start):
                    if held:
                        found.append((*split, part, b"\n".join(held)))
                    earlier = bisect_left(states.get(file, []), (start,))
                    is_open = earlier > 0 and states[file][earlier - 1][1]
                    split, held, part = (file, start), [], LATER if is_open else FIRST if start else HEADER
                held.append(line)
                is_open = ends_open(line, is_open) if b'"' in line else is_open
                if not is_open:
                    if part != HEADER:
                        found.append((file, start, WHOLE if part == FIRST else part, b"\n".join(held)))
                    held, part = [], FIRST
            yield pd.DataFrame(found, columns=["file", "start", "part", "record"])
            found = []
        if held:
            yield pd.DataFrame([(*split, part, b"\n".join(held))], columns=["file", "start", "part", "record"])

    texts = lines.mapInPandas(put_together, "file string, start long, part int, record binary").withColumn("record", F.col("record").cast("string"))
    records = texts.where(F.col("part") == WHOLE).select("file", "record")
    if any(is_open for known in states.values() for _, is_open in known):
        number = F.count_if(F.col("part") > LATER).over(Window.partitionBy("file").orderBy("start", "part"))
        parts = texts.where(F.col("part") != WHOLE).withColumn("number", number).groupBy("file", "number").agg(
            F.array_sort(F.collect_list(F.struct("start", "part", "record"))).alias("parts"), F.max("part").alias("first"))
        records = records.unionByName(parts.where(F.col("first") != HEADER).select("file", F.array_join("parts.record", "\n").alias("record")))
    return records.where("record != ''")
