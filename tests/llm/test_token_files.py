import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerlake.llm import token_files
from tests.conftest import data_dir

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], token_files.MODEL)


def expected(rows):
    model, start, result = Tokenizer.from_file(MODEL), 0, []
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        ids = np.array([*model.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        result.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    return result


def read_back(documents, folder):
    files = token_files.write_token_files(documents, folder, MODEL)
    return files, sorted(map(tuple, token_files.read_token_files(files).collect()))


def test_files_hold_the_ids_of_whole_texts_in_order(spark, scratch_dir):
    documents = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet")
    _, got = read_back(documents.repartition(5), f"{scratch_dir}/out")
    assert got == expected([tuple(r) for r in documents.select("doc_id", "text").collect()])


def test_odd_rows_and_no_rows(odd_documents, no_documents, scratch_dir):
    files, got = read_back(odd_documents, f"{scratch_dir}/odd")
    assert got == expected([tuple(r) for r in odd_documents.select("doc_id", "text").collect()])
    assert read_back(no_documents, f"{scratch_dir}/none")[1] == []


def test_one_document_is_read_alone_and_damage_is_noticed(odd_documents, scratch_dir):
    files, _ = read_back(odd_documents.coalesce(1), f"{scratch_dir}/one")
    path = files.first()["path"]
    reader = token_files.FrameReader(path)
    whole = reader.read(0)
    assert np.frombuffer(whole, "<u4")[-1] == token_files.END_ID
    reader.table = reader.table.copy()
    reader.table[0, 2] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        reader.read(0)


@pytest.mark.parametrize("spell_special", [False, True])
def test_words_are_cut_only_where_the_model_cuts(spell_special):
    """Random texts of letters, spaces, line breaks and symbols, made up for the test."""
    draw = random.Random(7)
    parts = ["a", "Don", "7", "²", "é", "é", " ", " ", "\n", "\t", " ", "\0", "'s", "'", ".", "_", "<|endoftext|>", "中", "\r\n"]
    texts = ["".join(draw.choices(parts, k=draw.randrange(12))) for _ in range(20_000)]
    model = Tokenizer.from_file(MODEL)
    model.encode_special_tokens = spell_special
    whole = [e.ids for e in model.encode_batch_fast(texts, add_special_tokens=False)]
    assert [ids.tolist() for ids in token_files.TokenEncoder(MODEL, spell_special).encode(texts)] == whole
