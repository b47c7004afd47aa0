"""Statistics of whole documents that quality models and rules read."""

from __future__ import annotations

from operator import eq

import numpy as np

from offerlens.llm.words import covered, hashes, repeated, windows

SPACE = b" \t\n\r\x0b\f"
SYMBOLS = b"#*$%&|<>"
#: UTF-8 bytes that continue a character.
CONTINUED = bytes(range(0x80, 0xC0))
UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ENDS = b".!?"
#: Window in which repeated phrases are sought.
PHRASE = 5

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
FEATURES = ("log_words", "word_length", "symbols", "upper", "marks", "ends", "digits", "other_signs", "dup_lines",
            "repeat_words", "same_as_last", "distinct_words", "line_words")
#: How a higher value may move the score: -1 never up, 0 freely.
MONOTONE = (0, 0, -1, -1, -1, 0, 0, 0, -1, -1, -1, 0, 0)


def without(text: bytes, signs: bytes) -> int:
    return len(text) - len(text.translate(None, signs))


def statistics(text: bytes) -> tuple[list[int], list[float]]:
    """The counts and the features of a text; all 0 for one without words."""
    words = text.split()
    n = len(words)
    if not n:
        return [0, 0, without(text, SYMBOLS), 0, 0], [0.0] * len(FEATURES)
    chars = len(text.translate(None, SPACE + CONTINUED))
    symbols = without(text, SYMBOLS)
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    dup_lines = len(lines) - len(set(lines))
    repeat = int(covered(repeated(windows(hashes(text), PHRASE)), PHRASE, n).sum()) if n > PHRASE else 0
    return ([n, chars, symbols, dup_lines, repeat],
            [np.log1p(n), chars / n, symbols / n, without(text, UPPER) / chars, without(text, b"!") / n,
             without(text, ENDS) / n, without(text, b"0123456789") / chars, without(text, b"@_/\\{}[]=+~^") / n,
             dup_lines / len(lines), repeat / n, sum(map(eq, words, words[1:])) / n, len(set(words)) / n ** 0.8,
             n / len(lines)])
