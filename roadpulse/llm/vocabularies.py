"""Public tokenizer vocabularies inside tasks: ids of whole texts and the bytes of each token."""

from __future__ import annotations

import json
import re

import numpy as np
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The fast encoder backtracks through white space and gives up within longer runs; the other one takes those texts.
LONG_SPACE = re.compile(r"\s{20000}")


def byte_of_character() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies: itself if printable, else one from 256 on."""
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}


class ByteVocabulary:
    """Byte-level pair encoding from the content of a JSON file, whose ids follow the order of its merges."""

    def __init__(self, content: str):
        model, byte = json.loads(content), byte_of_character()
        special = {token["id"] for token in model["added_tokens"]}
        ranks = {bytes(byte[x] for x in token): i for token, i in model["model"]["vocab"].items() if i not in special}
        self.tokens = np.full(max(model["model"]["vocab"].values()) + 1, b"", dtype=object)
        self.tokens[list(ranks.values())] = list(ranks)
        self._fast = tiktoken.Encoding("public", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._steady = Tokenizer.from_str(content)
        self._steady.encode_special_tokens = True

    def encode(self, text: str) -> np.ndarray:
        if len(text) >= 20_000 and LONG_SPACE.search(text):
            return np.array(self._steady.encode(text, add_special_tokens=False).ids, dtype=np.int64)
        return self._fast.encode_to_numpy(text, disallowed_special=()).astype(np.int64)


class PieceVocabulary:
    """Pieces with byte fallback, from the content of a model file. Encoding puts a space before the text."""

    def __init__(self, content: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=content)
        ids = range(self._model.get_piece_size())
        self.tokens = np.array([bytes([int(piece[1:-1], 16)]) if self._model.is_byte(i) else piece.replace("▁", " ").encode()
                                for i, piece in ((i, self._model.id_to_piece(i)) for i in ids)], dtype=object)

    def encode(self, text: str) -> np.ndarray:
        return np.array(self._model.encode(text, num_threads=1), dtype=np.int64)
