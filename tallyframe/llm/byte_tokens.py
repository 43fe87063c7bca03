"""Token ids by a byte-level merge vocabulary, for texts of any kind and length."""

from __future__ import annotations

import base64
import re
from functools import lru_cache

import regex
import tiktoken

# How the vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The encoder's own splitting recurses over white space, and runs out of stack on very long stretches of it.
LONG_SPACE = re.compile(r"\s{20000}")


class ByteTokens:
    def __init__(self, rank_file: str):
        with open(rank_file, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=self.ranks, special_tokens={})

    def ids(self, text: str) -> list[int]:
        """Ids of a whole text.  Special tokens written out in it are text like any other."""
        if len(text) >= 20000 and LONG_SPACE.search(text):
            return [i for part in regex.findall(SPLIT, text) for i in self.encoding._encode_single_piece(part)]
        return self.encoding.encode_ordinary(text)


@lru_cache(1)
def byte_tokens(rank_file: str) -> ByteTokens:
    """One for each Python worker."""
    return ByteTokens(rank_file)


class Kept(dict):
    """Results for words, kept for when they come again.  It is emptied when full, which bounds its memory to about 50 MB."""

    LIMIT = 1 << 18

    def __init__(self, find):
        super().__init__()
        self.find = find

    def __missing__(self, word: str):
        found = self.find(word)
        if len(word) < 40:
            if len(self) >= self.LIMIT:
                self.clear()
            self[word] = found
        return found
