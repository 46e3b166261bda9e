import itertools
import random
from collections import Counter

import numpy as np

from ledgerlake.llm import near_dedup
from ledgerlake.llm.components import connected
from tests.conftest import data_dir


def overlap(a, b):
    def runs(text):
        words = "".join(c if c.isalnum() or c == "_" else " " for c in (text or "").lower()).split()
        return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1))))

    a, b = runs(a), runs(b)
    return sum((a & b).values()) / max(sum((a | b).values()), 1)


def brute_force(rows):
    group = {i: i for i, _ in rows}
    for (i, a), (j, b) in itertools.combinations(sorted(rows), 2):
        if group[i] != group[j] and (overlap(a, b) >= 0.8 or (a or "") == (b or "")):
            old, new = max(group[i], group[j]), min(group[i], group[j])
            group = {k: new if g == old else g for k, g in group.items()}
    return group


def groups(documents):
    return {r["doc_id"]: r["group_id"] for r in near_dedup.near_duplicates(documents).collect()}


def test_groups_equal_brute_force(spark):
    documents = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet")
    assert groups(documents) == brute_force([tuple(r) for r in documents.select("doc_id", "text").collect()])


def test_chains_and_large_groups_of_edited_copies(spark):
    # Each made-up copy changes more words of the last, so distant ones only connect through others.
    draw = random.Random(3)
    text, rows = [f"w{draw.randrange(900)}" for _ in range(200)], []
    for i in range(60):
        text[draw.randrange(200)] = f"v{i}"
        rows.append((i, " ".join(text)))
    rows += [(100 + i, " ".join(f"u{draw.randrange(900)}" for _ in range(50))) for i in range(5)]
    assert groups(spark.createDataFrame(rows, "doc_id long, text string")) == brute_force(rows)


def test_odd_rows(odd_documents, no_documents):
    assert groups(odd_documents) == {0: 0, 1: 0, 2: 2, 3: 3, 4: 4, 5: 4, 6: 6, 7: 7, 8: 8}
    kept = near_dedup.one_of_each_group(odd_documents.unionByName(odd_documents))
    assert kept.columns == odd_documents.columns and sorted(r["doc_id"] for r in kept.collect()) == [0, 2, 3, 4, 6, 7, 8]
    assert groups(no_documents) == {}


def test_one_row_of_each_group_stays_whatever_its_doc_id(spark):
    x, y, z = (" ".join(f"{c}{i}" for i in range(20)) for c in "xyz")
    rows = [(5, x), (5, y), (2, y), (7, x), (None, x), (None, z), (None, z)]
    kept = near_dedup.one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect()), key=str) == [(2, y), (5, x), (None, z)]


def test_signatures_agree_as_often_as_the_multisets_overlap():
    draw = np.random.default_rng(1)
    a = draw.integers(1, 9, 300) * (draw.random(300) < 0.8)
    b = np.where(draw.random(300) < 0.7, a, draw.integers(0, 20, 300))
    in_a, in_b = np.flatnonzero(a), np.flatnonzero(b)
    rows = near_dedup.bag_minhash(np.r_[0 * in_a, 0 * in_b + 1], np.r_[in_a, in_b].astype(np.uint64) * np.uint64(7919), np.r_[a[in_a], b[in_b]], 2, 8192)
    assert abs((rows[0] == rows[1]).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.025


def test_components(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 90), (90, 95), (7, 7)]
    got = {r["node"]: r["component"] for r in connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {90: 90, 95: 90, 100: 90}
