"""Texts as numbered words, so that tokenizers do their work once for each distinct word.

A word comes with the space before it.  Runs of white space stay whole, together with what follows.
"""

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BORDER = "\0"


def number_words(texts: Sequence[str], cuts: dict[str, str] | None = None) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The distinct words of all texts, the number of each word in order, and the count of words in
    each text, which is at least one.

    ``cuts`` cut words further, so that fewer are distinct: patterns, and replacements that put BORDER
    between their groups.  Texts with runs of spaces go without them."""
    odd = {i: re.split(r"(?<=\S)(?= )", t) for i, t in enumerate(texts) if "  " in t or BORDER in t}
    marked = pc.replace_substring(pa.array(["" if i in odd else t for i, t in enumerate(texts)], pa.string()), " ", f"{BORDER} ")
    for pattern, cut in (cuts or {}).items():
        marked = pc.replace_substring_regex(marked, pattern, cut)
    split = pc.split_pattern(marked, BORDER)
    coded = split.flatten().dictionary_encode()
    words, number, size = coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy(), pc.list_value_length(split).to_numpy()
    if odd:
        known = {w: n for n, w in enumerate(words)}
        numbers = np.split(number, np.cumsum(size)[:-1])
        for i, own in odd.items():
            numbers[i] = np.array([known.setdefault(w, len(known)) for w in own])
        words, number, size = list(known), np.concatenate(numbers), np.array([len(n) for n in numbers])
    return words, number, size


def join_ids(ids: Sequence[bytes], number: np.ndarray, size: np.ndarray) -> list[np.ndarray]:
    """The ids of each text, given those of each distinct word as 32-bit little-endian integers."""
    flat, length = np.frombuffer(b"".join(ids), "<i4"), np.array([len(i) // 4 for i in ids], np.int64)
    count = length[number]
    end = np.cumsum(count)
    first = (np.cumsum(length) - length)[number] - end + count
    joined = flat[np.repeat(first, count) + np.arange(count.sum())]
    return np.split(joined, end[np.cumsum(size)[:-1] - 1])
