"""Fast encoding with the byte-pair ranks of a tokenizer's own JSON file.

The results equal those of the tokenizers library, which still encodes texts
that hold one of the file's special strings.
"""

from __future__ import annotations

import json
import os
import unicodedata
from array import array
from functools import lru_cache

import regex
import tiktoken

# Words that one worker process remembers: the first it meets, so the common ones.
REMEMBERED = 500_000

# How byte-level tokenizers split a text, and how those with word ends do.
BYTE_LEVEL = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WORD_LEVEL = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+""")


@lru_cache(maxsize=2)
def load_tokenizer(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def _load_ranks(path: str) -> tuple[tiktoken.Encoding, list[str]]:
    """The file's ranks, where a space after a word stands for the word-end mark, and its special strings."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = [token["content"] for token in content["added_tokens"]]
    end, byte = content["model"].get("end_of_word_suffix") or "", _byte_of_character()
    ranks: dict[bytes, int] = {}
    for token, rank in content["model"]["vocab"].items():
        if token not in special:
            ended = bool(end) and token.endswith(end)
            ranks[bytes(byte[c] for c in token.removesuffix(end if ended else "")) + b" " * ended] = rank
    pattern = r"[\s\S]+" if end else BYTE_LEVEL
    return tiktoken.Encoding("words", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}), special


class WordCounts(dict):
    """Token counts, for tokenizers with word ends, which drop white space and case.

    No token of theirs spans two words, so a common word is encoded only once.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = load_tokenizer(path)
        self.ranks, self.special = _load_ranks(path)

    def __missing__(self, word: str) -> int:
        if word.isascii() and word.isalpha():
            n = len(self.ranks.encode_ordinary(word.lower() + " "))
        elif any(s in word for s in self.special):
            n = len(self.tokenizer.encode(word, add_special_tokens=False).ids)
        else:
            lowered = "".join(c.lower() for c in unicodedata.normalize("NFC", word))
            n = sum(len(self.ranks.encode_ordinary(part + " ")) for part in WORD_LEVEL.findall(lowered))
        if len(self) < REMEMBERED:
            self[word] = n
        return n

    def count(self, text: str) -> int:
        return sum(map(self.__getitem__, text.replace("\n", " ").split(" ")))


class TextIds:
    """Token ids of texts, for byte-level tokenizers, which keep white space."""

    def __init__(self, path: str):
        self.path = path
        self.ranks, self.special = _load_ranks(path)

    def encode(self, text: str) -> array:
        if any(s in text for s in self.special):
            return array("I", load_tokenizer(self.path).encode(text, add_special_tokens=False).ids)
        return array("I", self.ranks.encode_ordinary(text))
