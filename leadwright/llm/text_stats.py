"""Counts of a whole text that tell prose from junk."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from leadwright.llm.rows import with_columns_of_text

SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 3
COUNTS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_distinct_words", "n_upper", "n_digits", "n_marks", "n_same_as_last",
)
_SPACES = np.frombuffer(b" \t\n\x0b\x0c\r", np.uint8)
_UPPER = np.arange(ord("A"), ord("Z") + 1)
_DIGITS = np.arange(ord("0"), ord("9") + 1)
_MARKS = np.frombuffer(b"!?:;=_~^/\\{}[]()@+`\"", np.uint8)


def repeated_words(word: np.ndarray, window: int = WINDOW_WORDS) -> int:
    """Words that lie in some window of words found twice or more; words are given as numbers."""
    count = len(word) - window + 1
    if count < 2:
        return 0
    code = word[:count]
    for place in range(1, window):
        code = np.unique(code, return_inverse=True)[1] * (word.max() + 1) + word[place : place + count]
    _, kind, times = np.unique(code, return_inverse=True, return_counts=True)
    repeated = times[kind] > 1
    inside = np.zeros(len(word), bool)
    for place in range(window):
        inside[place : place + count] |= repeated
    return int(inside.sum())


def counts_of(text: bytes) -> tuple[int, ...]:
    """The ``COUNTS`` of a text.

    Words end at ASCII white space and ``word_chars`` are their code points. ``n_dup_lines`` are
    lines with a word that equal an earlier line, ``n_repeat_words`` words in repeated windows of
    three, ``n_marks`` characters rare in prose and ``n_same_as_last`` words equal to the one before.
    """
    words = text.split()
    numbers = {word: number for number, word in enumerate(dict.fromkeys(words))}
    word = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    byte = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        int(byte.sum() - byte[0x80:0xC0].sum() - byte[_SPACES].sum()),
        int(byte[np.frombuffer(SYMBOLS, np.uint8)].sum()),
        len(lines) - len(set(lines)),
        repeated_words(word),
        len(lines),
        len(numbers),
        int(byte[_UPPER].sum()),
        int(byte[_DIGITS].sum()),
        int(byte[_MARKS].sum()),
        int((word[1:] == word[:-1]).sum()),
    )


def text_stats(docs: DataFrame) -> DataFrame:
    """``docs`` with ``COUNTS`` in place of ``text``, which holds whole texts as bytes."""

    def make():
        return lambda texts: list(np.array([counts_of(text) for text in texts], np.int64).T)

    return with_columns_of_text(docs, make, ", ".join(f"{name} bigint" for name in COUNTS))
