import itertools
import random

from ledgerlake.llm import decontamination as d


def test_masks_find_every_passage_with_two_replaced_words():
    for wrong in itertools.combinations(range(d.PASSAGE), 2):
        assert any(
            all(at + k not in wrong for k, c in enumerate(mask) if c == "1") for mask in d.MASKS for at in range(d.PASSAGE - len(mask) + 1)
        )


def test_passages_are_found_and_clean_texts_left(spark, odd_documents, no_documents):
    draw = random.Random(5)

    def words(n):
        return [f"w{draw.randrange(5000)}" for _ in range(n)]

    items = [words(n) for n in (13, 30, 60, 9)]
    two_wrong, three_wrong = [*items[0]], [*items[0]]
    two_wrong[3] = two_wrong[8] = "other"
    three_wrong[2] = three_wrong[6] = three_wrong[10] = "other"
    texts = [
        words(40) + items[1][5:20] + words(10), words(5) + two_wrong, three_wrong, words(500), items[2][:9] + words(30),
        items[3] + words(4), [w.upper() + "," for w in items[2]] * 3,
    ]
    documents = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(9, None), (10, "")], "item_id long, text string")
    found = d.benchmark_overlaps(documents.unionByName(documents), benchmark)
    assert {(r[0], r[1]) for r in found.collect()} == {(0, 1), (1, 0), (5, 3), (6, 2)}
    assert found.count() == 4
    assert sorted(r[0] for r in d.without_benchmarks(documents, benchmark).select("doc_id").collect()) == [2, 3, 4]
    assert d.without_benchmarks(odd_documents, benchmark).columns == odd_documents.columns
    assert d.without_benchmarks(odd_documents, benchmark).count() == odd_documents.count()
    assert d.benchmark_overlaps(no_documents, benchmark.where("false")).count() == 0


def test_short_items_are_found_with_any_allowed_words_replaced(spark):
    items = [[f"n{n}w{k}" for k in range(n)] for n in range(1, d.PASSAGE)]
    allowed = {n: 0 if n < 8 else 1 if n < 10 else 2 for n in range(1, d.PASSAGE)}
    texts, wanted = [], set()
    for item in items:
        n = len(item)
        for count in range(allowed[n] + 2):
            for wrong in itertools.combinations(range(n), count):
                if count <= allowed[n]:
                    wanted.add((len(texts), n))
                texts.append("some words " + " ".join("other" if k in wrong else w for k, w in enumerate(item)) + " and more")
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(len(i), " ".join(i)) for i in items], "item_id long, text string")
    assert {(r[0], r[1]) for r in d.benchmark_overlaps(documents, benchmark).collect()} == wanted


def test_documents_are_left_out_by_text_not_by_doc_id(spark):
    item = " ".join(f"w{i}" for i in range(20))
    documents = spark.createDataFrame([(None, item), (None, "clean"), (1, item), (1, "fine"), (2, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert {tuple(r) for r in d.without_benchmarks(documents, benchmark).collect()} == {(None, "clean"), (1, "fine"), (2, None)}
