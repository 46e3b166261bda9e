"""Periodic runs of words in whole texts, and texts without the repeated parts.

A run is a stretch of consecutive words in which words a fixed distance apart, its period, are the
same.  It holds its period at least twice, is at least ``SHORTEST`` words long, and no word beside it
goes on with the period.  Words are what white space of ASCII separates, and case counts.

The words are read in order.  Each suffix of the words so far belongs to a state of a suffix automaton,
and every state remembers where its words occurred last.  Reading a word recolours the path from the
state of the whole prefix to the root, as the access operation of a link-cut tree does: the path falls
into segments with one last occurrence each.  Where the distance to that occurrence is at most the
length that both share, the shared words follow each other at once: a square.  Squares with one
start and period are one run, which ends with the last of them.  The automaton of a stretch is
complete before the first access, so the tree is cut into fixed heavy paths, and an access passes few.

Both halves of a run hold the same words, so each of its words lies in a sequence of ``SHORTEST // 2``
words that occurs again nearby.  Stretches without such sequences need no automaton, which leaves out
most prose.  An automaton takes about 500 bytes for each word of its stretch.

Null and empty texts have no words and no runs, and give an empty text.  Rows that repeat a doc_id
stay separate rows.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.text import Block, chunks, mix, word_hashes

SHORTEST = 12
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _automaton(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """The suffix automaton: link and longest length of each state, and the state of each prefix."""
    link, longest, steps, prefixes, last = [-1], [0], [{}], [], 0
    for word in words:
        new, at = len(link), last
        link.append(0)
        longest.append(longest[last] + 1)
        steps.append({})
        while at >= 0 and word not in steps[at]:
            steps[at][word] = new
            at = link[at]
        if at >= 0:
            to = steps[at][word]
            if longest[to] > longest[at] + 1:
                copy = len(link)
                link.append(link[to])
                longest.append(longest[at] + 1)
                steps.append(dict(steps[to]))
                link[to] = copy
                while at >= 0 and steps[at].get(word) == to:
                    steps[at][word] = copy
                    at = link[at]
                to = copy
            link[new] = to
        prefixes.append(new)
        last = new
    return link, longest, prefixes


def _heavy_paths(link: list[int], longest: list[int]) -> list[int]:
    """The state nearest to the root on the heavy path of each state; the root has no path."""
    order = np.argsort(longest, kind="stable")[1:].tolist()
    size, largest, heavy = [1] * len(link), [0] * len(link), [0] * len(link)
    for state in reversed(order):
        parent = link[state]
        size[parent] += size[state]
        if size[state] > largest[parent]:
            largest[parent], heavy[parent] = size[state], state
    top = [0] * len(link)
    for state in order:
        parent = link[state]
        top[state] = top[parent] if parent and heavy[parent] == state else state
    return top


def periodic_runs(words: list[int], shortest: int = SHORTEST) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run, by start and then period."""
    link, longest, prefixes = _automaton(words)
    top = _heavy_paths(link, longest)
    coloured: dict[int, list[tuple[int, int]]] = defaultdict(list)  # segments of each heavy path, nearest to the root last
    ends: dict[tuple[int, int], int] = {}
    for end, state in enumerate(prefixes):
        newest = -1  # last occurrence of the segments below the present heavy path
        while state:
            path, depth, highest = coloured[top[state]], longest[state], newest
            while path:
                shared, before = path[-1]
                inside = shared <= depth
                if inside:
                    path.pop()
                else:
                    shared = depth
                if before > newest:
                    highest = max(highest, before)
                    if end - before <= shared:
                        ends[before - shared + 1, end - before] = end
                if shared == depth:
                    break
            path.append((depth, end))
            state, newest = link[top[state]], highest
    return sorted((start, end + 1 - start, period) for (start, period), end in ends.items() if end + 1 - start >= shortest)


def _stretches(word: np.ndarray, text: np.ndarray, half: int) -> Iterator[np.ndarray]:
    """The places of consecutive words of one text that can hold runs."""
    at, owner = np.arange(len(word)), text
    while len(at) >= 2 * half:
        n = len(at) - half + 1
        key = owner[:n].astype(np.uint64)
        for k in range(half):
            key = key * _BASE + word[at[k : k + n]]
        key = mix(key)
        whole = np.flatnonzero(owner[:n] == owner[half - 1 :])
        ordered = np.sort(key[whole])
        again = ordered[1:][ordered[1:] == ordered[:-1]]
        first = whole[np.isin(key[whole], again)] if len(again) else whole[:0]
        edges = np.zeros(len(at) + 1, np.int64)
        np.add.at(edges, first, 1)
        np.add.at(edges, first + half, -1)
        covered = np.cumsum(edges[:-1]) > 0
        if covered.all():
            break
        border = np.r_[True, ~covered[:-1] | (owner[1:] != owner[:-1])]
        at, owner = at[covered], np.cumsum(border & covered)[covered]
    else:
        return
    for places in np.split(at, np.flatnonzero(owner[1:] != owner[:-1]) + 1):
        if len(places) >= 2 * half:
            yield places


def _find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = batch["text"].tolist()
        for part in chunks(texts):
            split = [(t or b"").split() for t in texts[part]]
            count = np.array([len(words) for words in split])
            first, text = np.cumsum(count) - count, np.repeat(np.arange(len(split)), count)
            runs: list[list[tuple[int, int, int]]] = [[] for _ in split]
            kept = [b" ".join(words) for words in split]
            codes = np.frombuffer(b" ".join(k for k in kept if k), np.uint8)
            gaps = np.flatnonzero(codes == 32)
            if len(codes):
                hashes = word_hashes(Block(codes, codes != 32, np.r_[0, gaps + 1], np.r_[gaps, len(codes)], text))
                for places in _stretches(hashes, text, SHORTEST // 2):
                    own = text[places[0]]
                    begin = int(places[0] - first[own])
                    runs[own] += [(begin + start, length, period) for start, length, period in periodic_runs(hashes[places].tolist())]
            for own, found in enumerate(runs):
                if found:
                    edges = np.zeros(count[own] + 1, np.int64)
                    for start, length, period in found:
                        edges[start + period] += 1
                        edges[start + length] -= 1
                    kept[own] = b" ".join(split[own][i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0))
            yield pd.DataFrame({
                "doc_id": batch["doc_id"].iloc[part], "text": kept,
                **{name: [[run[k] for run in found] for found in runs] for k, name in enumerate(["start", "length", "period"])},
            })


def without_repeats(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``runs`` (an array of start, length and period, by start and then period) and ``text``:
    the words that no run repeats after its first period, joined by single spaces."""
    key = documents.schema["doc_id"].dataType.simpleString()
    found = documents.select("doc_id", F.col("text").cast("binary").alias("text")).mapInPandas(
        _find, f"doc_id {key}, text binary, start array<long>, length array<long>, period array<long>"
    )
    return found.select("doc_id", F.arrays_zip("start", "length", "period").alias("runs"), F.col("text").cast("string").alias("text"))


def repeat_digests(documents: DataFrame) -> DataFrame:
    """The number of runs of each document, its longest run (the first on a tie), and SHA-256 digests of
    all runs and of the text without repeats."""
    ranked = F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", *(r[c].cast("string") for c in ("start", "length", "period"))), F.lit("\n")))
    longest = F.col("longest")
    return without_repeats(documents).withColumn("longest", F.array_max(ranked)).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-longest["start"]).alias("start"), longest["length"].alias("length"), (-longest["period"]).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256"),
    )
