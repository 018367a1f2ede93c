"""Counts over one text that the quality operators share.

Words are runs of characters other than ASCII white space, which is what
``bytes.split`` returns; all counting is on whole texts.
"""

from __future__ import annotations

SYMBOLS = "#*$%&|<>"
GRAM = 5

_DIGITS = b"0123456789"
_UPPER = bytes(range(65, 91))
_STOPS = b".,;:!?"
_SPACE = b" \t\n\r\x0b\f"


def repeated_words(words: list[bytes], size: int = GRAM) -> int:
    """Words inside ``size``-word windows that occur twice or more."""
    if len(words) <= size:
        return 0
    grams = list(zip(*(words[i:] for i in range(size))))
    if len(set(grams)) == len(grams):
        return 0
    seen: dict[tuple, int] = {}
    for g in grams:
        seen[g] = seen.get(g, 0) + 1
    covered, end = 0, 0
    for i, g in enumerate(grams):
        if seen[g] > 1:
            covered += i + size - max(i, end)
            end = i + size
    return covered


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [x for x in text.split("\n") if x.encode("utf-8", "surrogatepass").split()]
    return len(lines) - len(set(lines))


def base_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """(words, characters in words, symbols, repeated lines, repeated words);
    all zero for null or empty text."""
    if not text:
        return 0, 0, 0, 0, 0
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    chars = len(text) - (len(data) - len(data.translate(None, _SPACE)))
    symbols = len(data) - len(data.translate(None, SYMBOLS.encode()))
    return len(words), chars, symbols, repeated_lines(text), repeated_words(words)


def shape_counts(text: str | None) -> tuple[int, int, int, int, int, int]:
    """(bytes, digits, capitals, punctuation marks, distinct words, lines)."""
    if not text:
        return 0, 0, 0, 0, 0, 0
    data = text.encode("utf-8", "surrogatepass")
    n = len(data)
    return (
        n,
        n - len(data.translate(None, _DIGITS)),
        n - len(data.translate(None, _UPPER)),
        n - len(data.translate(None, _STOPS)),
        len(set(data.split())),
        data.count(b"\n") + 1,
    )
