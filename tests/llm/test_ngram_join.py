"""Groups of similar documents against a comparison of all pairs."""

import random

import numpy as np
import pandas as pd

from ledgerlake.llm import ngram_join


def sets_of(documents):
    sets = {}
    for key, text in documents:
        words = tuple((text or "").lower().split())
        sets.setdefault(key, []).append({words[i : i + 4] for i in range(max(1, len(words) - 3))} if words else set())
    return sets


def expected(documents):
    sets, group = sets_of(documents), {key: key for key, _ in documents}
    for _ in sets:
        for a in sets:
            for b in sets:
                if any(100 * len(s & t) >= 85 * len(s | t) for s in sets[a] for t in sets[b] if s and t):
                    group[a] = group[b] = min(group[a], group[b])
    return group


def made_up_documents():
    """Chains of edited copies, two families whose members are just too different, and a shared passage."""
    rng = random.Random(3)
    words = [f"word{i}" for i in range(400)]
    documents, passage = [], rng.choices(words, k=30)
    for size in (6, 9, 40, 90):
        text = rng.choices(words, k=size)
        for _ in range(9):
            documents.append(text)
            text = list(text)
            for _ in range(1 + size // 60):
                text[rng.randrange(size)] = rng.choice(words)
    base = rng.choices(words, k=120)
    other = [w if i % 24 else "changed" for i, w in enumerate(base)]
    for family in (base, other):
        documents += [[*family[:i], "edited", *family[i + 1 :]] for i in range(3, 9)]
    documents += [[*passage, *rng.choices(words, k=8)] for _ in range(12)]
    return [(i, " ".join(d)) for i, d in enumerate(rng.sample(documents, len(documents)))]


def groups(spark, documents):
    frame = spark.createDataFrame(documents, "doc_id long, text string")
    return {(r["doc_id"], r["n_shingles"]): r["component_id"] for r in ngram_join.similar_groups(frame).collect()}


def test_groups_equal_a_comparison_of_all_pairs(spark):
    documents = made_up_documents()
    want, sets = expected(documents), sets_of(documents)
    assert groups(spark, documents) == {(key, len(sets[key][0])): group for key, group in want.items()}
    assert max(map(list(want.values()).count, want)) > 5


def test_rows_with_one_id_belong_together(spark):
    documents = [(5, "a b c d e"), (5, "p q r s t"), (2, "P q r s  t"), (7, "a b c d e"), (8, "x"), (9, "X"), (3, "x y")]
    assert groups(spark, documents) == {(5, 2): 2, (2, 2): 2, (7, 2): 2, (8, 1): 8, (9, 1): 8, (3, 1): 3}


def test_odd_documents(odd_documents, no_documents):
    found = {r["doc_id"]: tuple(r)[1:] for r in ngram_join.similar_groups(odd_documents).collect()}
    assert found == {0: (0, 0), 1: (0, 1), 2: (0, 2), 3: (1, 3), 4: (1, 4), 5: (1, 4), 6: (1, 6), 7: (2, 7), 8: (3, 8)}
    assert ngram_join.similar_groups(no_documents).count() == 0


def test_sketches_differ_in_no_more_bits_than_the_sets_in_ngrams():
    draw = np.random.default_rng(3)
    pool = draw.integers(0, 1 << 63, 3000).astype(np.uint64)
    sets = [np.unique(draw.choice(pool, n)) for n in (0, 1, 3, 40, 700, 2900) for _ in range(4)]
    rows = ngram_join.sketches(sets)
    for a, first in zip(sets, rows):
        for b, second in zip(sets, rows):
            assert np.bitwise_count((first ^ second).view(np.uint64)).sum() <= len(np.setxor1d(a, b))


def test_ngrams_of_several_sets_are_found_across_batches():
    rows = pd.DataFrame({
        "gram": [1, 2, 2, 2, 3, 3, 4, 5, 5], "whole": [7, 7, 7, 8, 8, 8, 9, 7, 9], "doc_id": [1, 1, 2, 3, 3, 4, 5, 1, 5], "place": 0, "size": 9,
    })
    for length in range(1, 10):
        batches = (rows.iloc[i : i + length] for i in range(0, len(rows), length))
        found = pd.concat(list(ngram_join._met(batches)))
        assert list(zip(found["gram"], found["doc_id"])) == [(2, 1), (2, 3), (5, 1), (5, 5)]
