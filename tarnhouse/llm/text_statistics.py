"""Text statistics used by quality rules and heuristic labelling functions."""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterable, Mapping
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import greatest, lit

from tarnhouse.llm.columns import text_bytes
from tarnhouse.llm.tasks import make_udf

SYMBOLS = b"#*$%&|<>"
SENTENCE_ENDS = (b".", b"!", b"?", b'."', b'!"', b'?"')
_CAPITALS = string.ascii_uppercase.encode()
_PUNCTUATION = string.punctuation.encode()
# Whitespace and UTF-8 continuation bytes.
_UNCOUNTED_BYTES = string.whitespace.encode() + bytes(range(0x80, 0xC0))
# Ratio name -> (numerator, denominator).
_RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "symbols": ("n_symbols", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "sentence_lines": ("n_sentence_lines", "n_lines"),
    "capitals": ("n_capitals", "word_chars"),
    "punctuation": ("n_punctuation", "word_chars"),
}


class TextStatistics(NamedTuple):
    """Counts for a single text. Words are split on ASCII whitespace, and blank lines are ignored."""

    n_words: int
    word_chars: int  # code points in words
    n_symbols: int  # characters listed in SYMBOLS
    n_dup_lines: int  # duplicates of an earlier line
    n_repeat_words: int  # words covered by a repeated word trigram
    n_lines: int
    n_sentence_lines: int  # lines ending in terminal punctuation
    n_capitals: int
    n_punctuation: int


def measure_text(text: bytes) -> TextStatistics:
    """Compute the statistics for one UTF-8 text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]

    def count_bytes(byte_values: bytes) -> int:
        return len(text) - len(text.translate(None, byte_values))

    return TextStatistics(
        n_words=len(words),
        word_chars=len(text) - count_bytes(_UNCOUNTED_BYTES),
        n_symbols=count_bytes(SYMBOLS),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=_count_repeated_trigram_words(words),
        n_lines=len(lines),
        n_sentence_lines=sum(line.rstrip().endswith(SENTENCE_ENDS) for line in lines),
        n_capitals=count_bytes(_CAPITALS),
        n_punctuation=count_bytes(_PUNCTUATION),
    )


def measure_texts(texts: Iterable[bytes]) -> dict[str, np.ndarray]:
    """Compute statistics for one or more UTF-8 texts, returning one array per ``TextStatistics`` field."""
    return dict(
        zip(
            TextStatistics._fields, np.array([*map(measure_text, texts)]).T, strict=True
        )
    )


def _count_repeated_trigram_words(words: list[bytes]) -> int:
    trigrams = list(map(b" ".join, zip(words, words[1:], words[2:], strict=False)))
    counts = Counter(trigrams)
    if len(counts) == len(trigrams):
        return 0
    return len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )


def text_statistics() -> Column:
    """Return a struct column of ``TextStatistics`` for a document's text. All fields are 0 for null text."""
    schema = ", ".join(f"{name} long" for name in TextStatistics._fields)
    return make_udf(measure_text, schema)(text_bytes())


def rule_ratios(stats: Column) -> dict[str, Column]:
    """Return length-normalised ratios of the counts. A ratio is 0 when its denominator is 0."""
    return {
        name: stats[num] / greatest(stats[denom], lit(1))
        for name, (num, denom) in _RATIOS.items()
    }


def ratio_arrays(stats: Mapping[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Compute the same ratios as ``rule_ratios`` from the arrays returned by ``measure_texts``."""
    return {
        name: stats[num] / np.maximum(stats[denom], 1)
        for name, (num, denom) in _RATIOS.items()
    }
