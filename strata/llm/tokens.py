"""Tokenizers that tasks load once and keep: a byte-level one, and one of pieces with marked blanks.

Files are named by their path on the machine that runs the task.  A folder of
None means the one that the environment variable ``TOKENIZER_DIR`` names there.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
import tiktoken
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

BYTE_LEVEL = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"
#: How byte-level vocabularies split a text before they merge bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The fast encoder can't match longer runs of white space than some 100,000 characters.
_LONG_BLANK = re.compile(r"\s{20000}")
_BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")


def _path(folder: str | None, name: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the others follow from U+0100.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _sizes(token_bytes: dict[int, bytes]) -> np.ndarray:
    """How many bytes each id stands for."""
    sizes = np.zeros(max(token_bytes) + 1, dtype=np.int64)
    sizes[list(token_bytes)] = list(map(len, token_bytes.values()))
    return sizes


class ByteLevel:
    """Ids of a byte-level vocabulary, and the bytes of each id.

    With ``special`` strings of special tokens in a text become their ids;
    otherwise they are ordinary text.
    """

    def __init__(self, path: str, special: bool = False):
        with open(path, encoding="utf-8") as file:
            told = json.load(file)
        letters = _byte_letters()
        ranks = {bytes(letters[c] for c in token): i for token, i in told["model"]["vocab"].items()}
        marks = {t["content"]: t["id"] for t in told["added_tokens"]} if special else {}
        self.token_bytes = {i: token for token, i in ranks.items()}
        self.token_sizes = _sizes(self.token_bytes)
        self.special = special
        self._fast = tiktoken.Encoding("byte_level", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=marks)
        self._plain = Tokenizer.from_file(path)
        self._plain.encode_special_tokens = not special

    def encode(self, text: str) -> list[int]:
        if len(text) > 20000 and _LONG_BLANK.search(text):
            return self._plain.encode(text, add_special_tokens=False).ids
        if self.special:
            return self._fast.encode(text, allowed_special="all", disallowed_special=())
        return self._fast.encode_ordinary(text)


class MarkedPieces:
    """Ids of a vocabulary of pieces, which puts a blank before each text, and the bytes of each id."""

    def __init__(self, path: str):
        self._model = SentencePieceProcessor(model_file=path)
        self.token_bytes = {}
        for i in range(self._model.vocab_size()):
            piece = self._model.id_to_piece(i)
            byte = _BYTE_PIECE.fullmatch(piece)
            self.token_bytes[i] = (bytes([int(byte[1], 16)]) if byte
                                   else piece.replace("▁", " ").encode())
        self.token_sizes = _sizes(self.token_bytes)
        self.blank = self._model.piece_to_id("▁")

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self._model.encode(texts, num_threads=1)


@lru_cache(maxsize=4)
def byte_level(folder: str | None = None, special: bool = False) -> ByteLevel:
    return ByteLevel(_path(folder, BYTE_LEVEL), special)


@lru_cache(maxsize=4)
def marked_pieces(folder: str | None = None) -> MarkedPieces:
    return MarkedPieces(_path(folder, PIECES))
