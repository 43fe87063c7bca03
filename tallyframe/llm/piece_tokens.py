"""Token ids by a SentencePiece vocabulary, and the text back from them.

An Aho-Corasick automaton over all pieces runs once over each word.  At every position it names the pieces that
end there, the longest by its own state and the shorter ones along the output links, and each of them may
improve the best score so far: a Viterbi search in a single pass.

Pieces of a unigram vocabulary have log-probabilities as scores.  Those of a merge vocabulary are only ranked;
the logarithm of the rank takes their place, as frequencies fall with the rank by Zipf's law.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from operator import itemgetter

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from tallyframe.sources.tables import load

SPACE = "▁"
# Pieces hold the mark of a space at their start only, so a text can be cut before it.
UNIT = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")


class PieceTokens(dict):
    """Encoder and decoder for one vocabulary; the ids of short words are kept for when they come again, in at most 70 MB."""

    LIMIT = 1 << 18

    def __init__(self, model_file: str):
        super().__init__()
        model = ModelProto()
        with open(model_file, "rb") as file:
            model.ParseFromString(file.read())
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(model.pieces) if p.type == p.BYTE}
        self.spelling = [p.piece.replace(SPACE, " ").encode() for p in model.pieces]
        for byte, i in self.bytes.items():
            self.spelling[i] = bytes([byte])
        self.unknown = next(i for i, p in enumerate(model.pieces) if p.type == p.UNKNOWN)
        self.automaton, least = ahocorasick.Automaton(), 0.0
        for i, p in enumerate(model.pieces):
            if p.type in (p.NORMAL, p.USER_DEFINED):
                score = -math.log(2 - p.score) if model.trainer_spec.model_type == model.trainer_spec.BPE else p.score
                self.automaton.add_word(p.piece, (len(p.piece), i, score))
                least = min(least, score)
        self.automaton.make_automaton()
        self.characters = {word for word in self.automaton if len(word) == 1}
        self.penalty = least - 10  # of a character that is no piece

    def __missing__(self, unit: str) -> tuple[int, ...]:
        best, back = [0.0] + [float("-inf")] * len(unit), [(0, -1)] * (len(unit) + 1)
        matches = self.automaton.iter(unit)
        if not self.characters.issuperset(unit):
            alone = ((i, (1, -1, self.penalty)) for i, c in enumerate(unit) if c not in self.characters)
            matches = sorted(chain(matches, alone), key=itemgetter(0))
        for last, (length, piece, score) in matches:
            end = last + 1
            score += best[end - length]
            if score > best[end]:
                best[end], back[end] = score, (end - length, piece)
        ids, at = [], len(unit)
        while at:
            start, piece = back[at]
            ids += [piece] if piece >= 0 else self.as_bytes(unit[start:at])[::-1]
            at = start
        found = tuple(reversed(ids))
        if len(unit) < 40:
            if len(self) >= self.LIMIT:
                self.clear()
            self[unit] = found
        return found

    def as_bytes(self, character: str) -> list[int]:
        return [self.bytes.get(b, self.unknown) for b in character.encode()]

    def encode(self, text: str) -> list[int]:
        """Ids of a text.  The mark of a space, where the text itself holds it, is spelt in bytes."""
        if not text:
            return []
        ids: list[int] = []
        for i, part in enumerate((" " + text).split(SPACE)):
            ids += self.as_bytes(SPACE) if i else []
            ids += chain.from_iterable(map(self.__getitem__, UNIT.findall(part.replace(" ", SPACE))))
        return ids

    def decode(self, ids: list[int]) -> str:
        """The text that ``encode`` was given."""
        return b"".join(map(self.spelling.__getitem__, ids)).decode(errors="replace")[1:]


@lru_cache(1)
def piece_tokens(model_file: str) -> PieceTokens:
    """One for each Python worker."""
    return PieceTokens(model_file)


ROWS_AT_ONCE = 500


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) as doc_id, ids and restored: whether decoding the ids gives the text back.

    NULL and empty texts have no ids, and decode to the empty text.
    """
    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = piece_tokens(model_file)
        for frame in frames:
            for start in range(0, len(frame), ROWS_AT_ONCE):
                part = frame.iloc[start:start + ROWS_AT_ONCE]
                texts = [text or "" for text in part["text"]]
                ids = [tokens.encode(text) for text in texts]
                yield pd.DataFrame({"doc_id": part["doc_id"].astype("Int64").to_numpy(), "ids": [np.array(i, "int32") for i in ids],
                                    "restored": [tokens.decode(i) == text for i, text in zip(ids, texts)]}).astype({"doc_id": "Int64"})
        tokens.clear()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(encode, "doc_id long, ids array<int>, restored boolean")


def decode_documents(encoded: DataFrame, model_file: str) -> DataFrame:
    """``encoded`` (``doc_id``, ``ids``) as doc_id and text."""
    def decode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = piece_tokens(model_file)
        for frame in frames:
            yield pd.DataFrame({"doc_id": frame["doc_id"].astype("Int64"), "text": [tokens.decode(i.tolist()) for i in frame["ids"]]})

    return encoded.select("doc_id", "ids").mapInPandas(decode, "doc_id long, text string")


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole ``documents`` table as ids, each decoded again, with the vocabulary in TOKENIZER_DIR."""
    return encode_documents(load(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
