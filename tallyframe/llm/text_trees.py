"""Fingerprints of texts that tell where two versions differ: Merkle trees over phrases, paragraphs and sections.

Every line is a paragraph, cut into phrases after punctuation.  A digest of each phrase is a leaf; a paragraph's
digest is taken over those of its phrases, a section's over its paragraphs and the root's over all sections.
A section ends where the digest of a paragraph says so, so text that is put in or taken out changes its own
section and no other.  Equal roots mean equal texts; where roots differ, only sections that differ need a look.

All of it is column expressions: a tree is built within its row, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The places right after a mark and its space; nothing is lost by cutting there.
PHRASE = r"(?<=[.,;:!?] )"
# First digits of a paragraph's digest that end a section: after eight paragraphs on average.
LAST_OF_SECTION = ["0", "1"]


def digest(parts: Column) -> Column:
    return F.md5(F.array_join(parts, ""))


def tree(text: Column) -> Column:
    """Tree of a text as root, sections, paragraphs and phrases (digests of a level in order), and the last paragraph of each section.

    NULL counts as the empty text, which has one empty phrase.
    """
    lines = F.split(F.coalesce(text, F.lit("")), "\n")
    phrases = F.transform(lines, lambda line: F.transform(F.split(line, PHRASE), F.md5))
    leaves = F.named_struct(F.lit("phrases"), F.flatten(phrases), F.lit("paragraphs"), F.transform(phrases, digest))
    return with_sections(leaves)


def with_sections(leaves: Column) -> Column:
    """``leaves`` (phrases and paragraphs) with the levels above them."""
    def above(level: Column) -> Column:
        paragraphs = level["paragraphs"]
        ends = F.filter(F.sequence(F.lit(1), F.size(paragraphs)), lambda i: (i == F.size(paragraphs)) | F.left(
            F.element_at(paragraphs, i), F.lit(1)).isin(LAST_OF_SECTION))
        return rooted(level, ends)

    return once(leaves, above)


def rooted(level: Column, ends: Column) -> Column:
    def sections(ends: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), ends)
        return F.transform(ends, lambda end, i: digest(F.slice(level["paragraphs"], F.get(starts, i) + 1, end - F.get(starts, i))))

    def finished(both: Column) -> Column:
        return F.struct(digest(both["sections"]).alias("root"), both["sections"].alias("sections"), level["paragraphs"].alias("paragraphs"),
                        level["phrases"].alias("phrases"), both["ends"].alias("section_ends"))

    return once(ends, lambda e: once(F.struct(sections(e).alias("sections"), e.alias("ends")), finished))


def once(value: Column, use) -> Column:
    """``use(value)`` with ``value`` worked out a single time, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def likeness(one: Column, other: Column) -> Column:
    """Share of phrases that two trees have in common, from 0 to 1; equal texts have 1."""
    a, b = F.array_distinct(one["phrases"]), F.array_distinct(other["phrases"])
    shared = F.size(F.array_intersect(one["phrases"], other["phrases"]))
    return F.when(one["root"] == other["root"], 1.0).otherwise(2.0 * shared / (F.size(a) + F.size(b)))


def fingerprints(docs: DataFrame) -> DataFrame:
    """doc_id, root and tree of every row of ``docs`` (``doc_id``, ``text``); repeated rows have a row each."""
    return docs.select("doc_id", tree(F.col("text")).alias("tree")).select("doc_id", F.col("tree.root").alias("fingerprint"), "tree")


def edits(before: DataFrame, after: DataFrame) -> DataFrame:
    """Where texts changed between two versions of a table, both as returned by ``fingerprints`` with one row for each ``doc_id``.

    Returns one row for each document in both whose roots differ: doc_id, and the numbers (from 1) of the
    paragraphs in either version that the other doesn't have.  Sections that both have are passed over whole.
    """
    old, new = before.select("doc_id", F.col("tree").alias("old")), after.select("doc_id", F.col("tree").alias("new"))
    both = old.join(new, "doc_id").where(F.col("old.root") != F.col("new.root"))
    return both.select("doc_id", only_in(F.col("old"), F.col("new")).alias("removed"), only_in(F.col("new"), F.col("old")).alias("added"))


def only_in(one: Column, other: Column) -> Column:
    """Numbers of the paragraphs of one tree that aren't in the other, found below the sections that aren't."""
    starts = F.concat(F.array(F.lit(0)), one["section_ends"])
    changed = F.filter(F.transform(one["sections"], lambda s, i: F.struct(
        s.alias("digest"), (F.get(starts, i) + 1).alias("first"), F.get(starts, i + 1).alias("last"))),
        lambda s: ~F.array_contains(other["sections"], s["digest"]))
    numbers = F.flatten(F.transform(changed, lambda s: F.sequence(s["first"], s["last"])))
    return F.filter(numbers, lambda i: ~F.array_contains(other["paragraphs"], F.element_at(one["paragraphs"], i)))
