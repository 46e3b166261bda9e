import pytest

#: Odd rows of every kind: null, empty, symbols only, repeated, and one long text.
ODD_TEXTS = [None, "", " ", "%%% !!", "One word.", "One word.", "a  b \t c\n\n d   ", "naïve 日本語 ▁ \U0001f600 <|endoftext|>", "lorem ipsum dolor " * 40000]


@pytest.fixture(scope="session")
def odd_documents(spark):
    rows = [(i, t, None, None, None if t is None else len(t), "extra") for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, score string")


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.where("false")
