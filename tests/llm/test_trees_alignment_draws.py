"""Text trees, aligned vocabularies and draws towards a target, against brute force on small built rows."""

from __future__ import annotations

import hashlib
import json
import math
import os
import re
import zlib

import pytest
from pyspark.sql import functions as F

from tallyframe.llm import importance


def vocabularies() -> list[str]:
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")]


def tokens_of(text: str) -> tuple[list, list]:
    """(id, bytes) of both vocabularies by their own libraries."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    byte_level = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    byte_level.encode_special_tokens = True
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")) as file:
        names = {i: name for name, i in json.load(file)["model"]["vocab"].items()}
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves
    of_character = {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in plain)}
    a = [(i, bytes(of_character[c] for c in names[i])) for i in byte_level.encode(" " + text, add_special_tokens=False).ids]
    pieces = SentencePieceProcessor(model_file=vocabularies()[1])
    b = []
    for i in pieces.encode(text):
        piece = pieces.id_to_piece(i)
        b.append((i, bytes([int(piece[3:5], 16)]) if re.fullmatch("<0x..>", piece) else piece.replace("▁", " ").encode()))
    return a, b


def spans(tokens: list) -> list[tuple[int, int, int]]:
    out, at = [], 0
    for i, raw in tokens:
        out.append((i, at, at + len(raw)))
        at += len(raw)
    return out


def test_selection_finds_every_key_of_tied_rows(spark):
    rows = [(i % 7, i % 50, i) for i in range(3000)]
    keys = spark.createDataFrame(rows, "behind long, id long, row long").repartition(5)
    for n in (1, 2, 1499, 3000):
        assert importance.nth_key(keys, n, few=16) == sorted(rows)[n - 1]
