"""Periodic runs against a direct search over all periods."""

import random

from ledgerlake.llm import repeats


def all_runs(words, shortest=repeats.SHORTEST):
    found = []
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i == len(words) - period or words[i] != words[i + period]:
                length = i - start + period
                if length >= max(shortest, 2 * period):
                    found.append((start, length, period))
                start = i + 1
    smallest = [r for r in found if not any(s <= r[0] and r[0] + r[1] <= s + n and p < r[2] for s, n, p in found)]
    return sorted(smallest)


def made_up_words(rng):
    words = [rng.randrange(rng.choice([1, 2, 3, 6])) for _ in range(rng.randint(1, 70))]
    if rng.random() < 0.5:
        start, period = rng.randrange(len(words)), rng.randint(1, len(words))
        words = [w if i < start else words[start + (i - start) % period] for i, w in enumerate(words)]
    return words


def test_automaton_finds_all_runs():
    rng = random.Random(5)
    for _ in range(1500):
        words = made_up_words(rng)
        assert repeats.periodic_runs(words) == all_runs(words), words


def test_texts_and_runs(spark):
    rng = random.Random(6)
    texts = [" ".join(f"w{w}" for w in made_up_words(rng)) for _ in range(300)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in repeats.without_repeats(documents).collect():
        words = texts[row["doc_id"]].split()
        runs = all_runs(words)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert [tuple(r) for r in row["runs"]] == runs
        assert row["text"] == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_odd_documents(odd_documents, no_documents):
    rows = {r["doc_id"]: r for r in repeats.repeat_digests(odd_documents).collect()}
    assert [rows[i]["n_runs"] for i in range(9)] == [0] * 8 + [1]
    assert tuple(rows[8])[2:6] == (0, 120000, 3, 40000000) and tuple(rows[0])[2:6] == (None,) * 4
    assert rows[0]["collapsed_sha256"] == rows[1]["collapsed_sha256"] == rows[2]["collapsed_sha256"]
    assert repeats.repeat_digests(no_documents).count() == 0
