"""Quality rules on how a public vocabulary cuts up a text.

A vocabulary needs more, shorter and more broken tokens for text unlike what it was made from. Three
measures of each text (characters per token, the share of tokens that hold no whole character, and how evenly
its different tokens are used) are compared with fixed bands for the text's language.
"""

from __future__ import annotations

import base64
import os
import re
from functools import reduce
from operator import and_

import numpy as np
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.hashing import chunks, hash_words, mix, ngrams, room
from roadpulse.llm.texts import from_texts

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MEASURES = ["chars_per_token", "broken_share", "token_entropy"]
# Least and greatest usual values of the measures under the default vocabulary. Prose in the four languages has 2.1 to 4.9
# characters a token, at most 0.03 broken tokens and an entropy of 0.7 to 0.97; words of random letters have 1.7 characters a token.
PROSE = {"chars_per_token": (2.0, 7.0), "broken_share": (0.0, 0.05), "token_entropy": (0.6, 1.0)}
BANDS = {"de": PROSE, "en": PROSE, "es": PROSE, "fr": PROSE}
# Other scripts may take several tokens for a character.
OTHER_LANGUAGES = {"chars_per_token": (0.3, 12.0), "broken_share": (0.0, 0.9), "token_entropy": (0.5, 1.0)}
LEAST_WORDS = 50

# The encoder backtracks through white space and gives up within much longer runs, so these are encoded in pieces.
LONG_SPACE = re.compile(r"(\s{80000})")

NEW_COLUMNS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_tokens long, "
               "chars_per_token double, broken_share double, token_entropy double")
SYMBOL_BYTES = np.isin(np.arange(256), list(b"#*$%&|<>")).astype(np.int64)
# Bytes that begin a character which is not white space.
CHARACTER_BYTES = np.array([byte & 0xC0 != 0x80 and byte not in b"\t\n\r\x0b\x0c " for byte in range(256)], dtype=np.int64)


def read_vocabulary(path: str) -> dict[bytes, int]:
    """Token ranks from a file of base64 tokens and numbers."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def repeated_words(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Words of each text, and how many stand in a window of three words that the text has twice."""
    words, bounds = hash_words(texts)
    owner, left = room(bounds)
    grams = ngrams(words, 3)
    at = np.flatnonzero(left[:len(grams)] >= 3)
    _, place, counts = np.unique(mix(grams[at] + mix(owner[at].astype(np.uint64))), return_inverse=True, return_counts=True)
    at = at[counts[place] > 1]
    hit = np.zeros(len(words), dtype=bool)
    for i in range(3):
        hit[at + i] = True
    return np.diff(bounds), np.bincount(owner[hit], minlength=len(texts))


def repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def measure_texts(docs: DataFrame, keep: list[str], vocabulary: str | None = None) -> DataFrame:
    """Counts of words, symbols, repeats and tokens for each row, beside the columns ``keep``.

    ``vocabulary`` is a file of token ranks; by default one for many languages in the folder ``TOKENIZER_DIR``. A
    null or empty text has zeros, and null token measures.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ranks = docs.sparkSession.sparkContext.broadcast(read_vocabulary(path))
    made: dict = {}

    def compute(texts: list[bytes | None]) -> dict:
        if not made:
            made["encoding"] = tiktoken.Encoding("public", pat_str=SPLIT, mergeable_ranks=ranks.value, special_tokens={})
            made["broken"] = np.zeros(max(ranks.value.values()) + 1, dtype=bool)
            made["broken"][[rank for token, rank in ranks.value.items() if not token.decode("utf-8", "ignore")]] = True
        repeats = [repeated_words(texts[low:high]) for low, high in chunks(texts)]
        rows = []
        for text in texts:
            text = text or b""
            of_bytes = np.bincount(np.frombuffer(text, dtype=np.uint8), minlength=256)
            whole = text.decode("utf-8", "replace")
            pieces = LONG_SPACE.split(whole) if len(whole) >= 80_000 else [whole]
            tokens = np.concatenate([made["encoding"].encode_to_numpy(piece, disallowed_special=()) for piece in pieces]).astype(np.int64)
            share = np.unique(tokens, return_counts=True)[1] / max(1, len(tokens))
            rows.append((int(of_bytes @ CHARACTER_BYTES), int(of_bytes @ SYMBOL_BYTES), repeated_lines(text), len(tokens), *((
                len(whole) / len(tokens), made["broken"][tokens].mean(),
                -(share * np.log2(share)).sum() / np.log2(len(share) + 1)) if len(tokens) else (None, None, None))))
        names = ["word_chars", "n_symbols", "n_dup_lines", "n_tokens", *MEASURES]
        return {"n_words": np.concatenate([x for x, _ in repeats] or [[]]), "n_repeat_words": np.concatenate([x for _, x in repeats] or [[]]),
                **{name: [row[i] for row in rows] for i, name in enumerate(names)}}

    return from_texts(docs, compute, NEW_COLUMNS, keep)


def in_band(band: dict[str, tuple[float, float]]) -> Column:
    return reduce(and_, (F.col(name).between(*limits) for name, limits in band.items()))


def judge_fertility(docs: DataFrame, keep: list[str], vocabulary: str | None = None,
                    bands: dict[str, dict[str, tuple[float, float]]] = BANDS) -> DataFrame:
    """Which texts pass the rules: adds ``base_failed`` and ``kept`` to the measures of each row.

    Takes ``text`` and ``lang``. A text fails outright with under 50 words, or if over half its words stand in repeated
    three-word windows. Of the others, those outside the band of their language are not kept. ``bands`` has the limits of
    each measure by language and belongs to a vocabulary; languages it doesn't name, and a null ``lang``, have a wide band.
    Verdicts don't depend on other rows. Columns of ``docs`` with the names of new ones are replaced.
    """
    new = ["base_failed", "kept", "band_lang"]
    measured = measure_texts(docs.withColumn("band_lang", F.lower(F.col("lang").cast("string"))),
                             [*(x for x in keep if x not in new), "band_lang"], vocabulary)
    usual = in_band(OTHER_LANGUAGES)
    for lang, band in bands.items():
        usual = F.when(F.col("band_lang") == lang, in_band(band)).otherwise(usual)
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & F.coalesce(usual, F.lit(False))).drop("band_lang")
