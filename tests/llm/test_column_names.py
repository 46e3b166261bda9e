from ledgerlake.llm import decontamination, near_dedup


def test_documents_may_have_columns_of_any_name(spark):
    passage = " ".join(f"w{i}" for i in range(30))
    rows = [(1, passage, "a", "b"), (2, "some other words", "c", "d"), (3, "some other words", "e", "f")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, _row string, _text string")
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    assert sorted(map(tuple, decontamination.without_benchmarks(documents, benchmark).collect())) == rows[1:]
    assert sorted(map(tuple, near_dedup.one_of_each_group(documents).collect())) == rows[:2]
