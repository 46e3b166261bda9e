"""Words of whole texts as numpy arrays of 64-bit hashes.

A word is a run of letters, digits and underscores, compared in lower case.  All functions
take a sequence of texts, in which None counts as an empty text.  Work goes through blocks of
bounded size, so a very long text needs memory for its hashes only.
"""

import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np

BLOCK_CHARS = 1 << 19
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


class Block(NamedTuple):
    """Part of a sequence of texts: its lower-case code points, and where its words lie."""

    codes: np.ndarray
    inside: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    document: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(1)
def _word_characters() -> np.ndarray:
    return np.fromiter((chr(i).isalnum() or i == 95 for i in range(0x110000)), bool, 0x110000)


@lru_cache(4)
def _powers(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def _parts(texts: Sequence[str | None]) -> Iterator[list[tuple[int, str]]]:
    """Texts, or parts of long ones cut between words, in groups of about BLOCK_CHARS."""
    group, size = [], 0
    for i, text in enumerate(texts):
        text, at = (text or "").lower(), 0
        while at < len(text):
            gap = re.compile(r"\W").search(text, at + BLOCK_CHARS) if len(text) - at > BLOCK_CHARS else None
            end = gap.start() if gap else len(text)
            group.append((i, text[at:end]))
            size, at = size + end - at, end
            if size >= BLOCK_CHARS:
                yield group
                group, size = [], 0
    if group:
        yield group


def blocks(texts: Sequence[str | None]) -> Iterator[Block]:
    """The words of all texts, in order."""
    for group in _parts(texts):
        joined = "\n" + "\n".join(part for _, part in group) + "\n"
        codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        inside = _word_characters()[codes]
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        offsets = np.cumsum([1] + [len(part) + 1 for _, part in group])
        owner = np.array([i for i, _ in group])
        starts = edges[::2]
        yield Block(codes, inside, starts, edges[1::2], owner[np.searchsorted(offsets, starts, "right") - 1])


def word_hashes(block: Block) -> np.ndarray:
    """A hash of each word, equal for equal words wherever they stand."""
    size = 1 << int(len(block.codes)).bit_length()
    sums = np.zeros(len(block.codes) + 1, np.uint64)
    np.cumsum((block.codes + np.uint64(1)) * _powers(int(_BASE), size)[: len(block.codes)], out=sums[1:])
    return mix((sums[block.ends] - sums[block.starts]) * _powers(int(_INVERSE), size)[block.starts])


def words(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Of every word, in order: the position of its text in ``texts``, and its hash."""
    found = [(b.document, word_hashes(b)) for b in blocks(texts)]
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return np.concatenate([d for d, _ in found]), np.concatenate([h for _, h in found])


def shingles(texts: Sequence[str | None], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Of every run of ``length`` words: the position of its text, and a hash.  A text of fewer
    words, but at least one, has one shingle of all its words."""
    document, word = words(texts)
    total = np.zeros(len(word), np.uint64)
    last = np.searchsorted(document, document, "right")
    first = np.searchsorted(document, document, "left")
    for k in range(length):
        there = np.arange(len(word)) + k
        following = np.where(there < last, word[np.minimum(there, len(word) - 1)], np.uint64(0)) if len(word) else word
        total = mix(total * np.uint64(3) + following)
    position = np.arange(len(word)) - first
    kept = position <= np.maximum(last - first - length, 0)
    return document[kept], total[kept]


def chunks(texts: Sequence[str | None], most_chars: int = BLOCK_CHARS) -> Iterator[slice]:
    """Slices of ``texts`` that hold about ``most_chars`` characters, or one longer text."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= most_chars:
            yield slice(start, i + 1)
            start, size = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))
