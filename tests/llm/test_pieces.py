import os

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ledgerlake.llm import pieces
from tests.conftest import data_dir
from tests.llm.conftest import ODD_TEXTS

PATH = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL)


@pytest.fixture(scope="module")
def model():
    return pieces.piece_model(PATH)


def test_ids_equal_those_of_the_models_own_library(spark, model):
    texts = [r[0] for r in spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet").select("text").collect()]
    texts += ["aaaaaaaaaaa", "日本語の文章。" * 30, "x" * 300, "=-" * 90, "don't 1234567", "\0a\0", "  the   end  "]
    own = SentencePieceProcessor(model_file=PATH)
    assert [ids.tolist() for ids in model.encode(texts)] == own.encode(texts, num_threads=1)


def test_texts_come_back(model):
    assert model.decode(model.encode(ODD_TEXTS)) == [(t or "").encode() for t in ODD_TEXTS]


def test_columns(odd_documents, no_documents):
    rows = pieces.encoded(odd_documents).orderBy("doc_id").collect()
    assert [r["n_pieces"] for r in rows[:2]] == [0, 0] and rows[8]["n_pieces"] == len(rows[8]["ids"]) > 40000
    assert pieces.encoded(no_documents).count() == 0


def test_one_pass_checks_that_texts_come_back(odd_documents):
    rows = pieces.encoded(odd_documents, check=True).withColumn("text", pieces.decode(F.col("ids"), PATH)).orderBy("doc_id").collect()
    assert all(r["restored"] for r in rows) and [r["text"] for r in rows] == [t or "" for t in ODD_TEXTS]
