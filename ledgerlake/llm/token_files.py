"""Token ids in seekable zstandard files, in ascending order of doc_id.

Each document is an independent zstandard frame of 32-bit little-endian ids.  A skippable frame
with all doc_ids follows, then a seek table in the public seekable format: the compressed size,
size and checksum (low half of XXH64) of each frame.  A reader takes the table from the end of
the file and decompresses only the frames it wants; any zstandard tool can unpack the whole file.

A null text counts as empty and holds the end id only.  Rows that share a doc_id lie next to each
other.  Each file is written under a name of its own, and only those that the finished job lists
count, so a task that runs again leaves no trace in the result.
"""

import os
import re
import struct
import uuid
import zlib
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import accumulate, chain

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlake.llm.distinct_words import BORDER, join_ids, number_words
from ledgerlake.llm.files import locate
from ledgerlake.llm.staging import stage
from ledgerlake.llm.text import chunks
from ledgerlake.sources.tables import new_run_dir, read_source

MODEL = "byte_bpe_50k.json"
END_ID = 2
CACHED_WORDS = 600_000
BATCH_CHARS = 1 << 21
_SKIPPABLE, _SEEK_TABLE, _SEEKABLE = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
_FOOTER = struct.Struct("<IBI")
# Letters and digits never join with the symbol after them, nor a line break between words with either.
_CUTS = {r"([\pL\pN])([^\pL\pN\s\x00])": rf"\1{BORDER}\2", r"([^\s\x00])\n([\pL\pN])": f"\\1{BORDER}\n{BORDER}\\2"}


class TokenEncoder:
    """Encodes texts with a byte-level model, each distinct word once.

    Such a model never joins characters across the space before a word, so the ids of a text are
    those of its words in order.  Punctuation after a word counts as a word of its own.

    The strings of the model's special tokens become those tokens, or with ``spell_special`` ordinary
    text."""

    def __init__(self, path: str, spell_special: bool = False):
        self.model = Tokenizer.from_file(path)
        self.model.encode_special_tokens = spell_special
        self.special = [] if spell_special else [t.content for t in self.model.get_added_tokens_decoder().values()]
        self.words: dict[str, bytes] = {}

    def encode(self, texts: Sequence[str | None]) -> list[np.ndarray]:
        """The ids of each text."""
        result = []
        for part in chunks(texts, BATCH_CHARS):
            words, number, size = number_words([t or "" for t in texts[part]], _CUTS)
            known = list(map(self.words.get, words))
            fresh = [i for i, ids in enumerate(known) if ids is None]
            if len(self.words) + len(fresh) > CACHED_WORDS:
                fresh, self.words = range(len(words)), {}
            for i, ids in zip(fresh, self._encode_words([words[i] for i in fresh])):
                known[i] = self.words[words[i]] = ids
            result += join_ids(known, number, size)
        for i, text in enumerate(texts):
            if text and any(s in text for s in self.special):
                result[i] = np.array(self.model.encode(text, add_special_tokens=False).ids, "<i4")
        return result

    def _encode_words(self, words: list[str]) -> Iterator[bytes]:
        """The ids of each word as 32-bit little-endian integers."""
        found = [e.ids for e in self.model.encode_batch_fast(words, add_special_tokens=False)]
        packed = np.fromiter(chain.from_iterable(found), "<i4").tobytes()
        ends = list(accumulate(4 * len(ids) for ids in found))
        return (packed[start:end] for start, end in zip([0, *ends], ends))


@lru_cache(2)
def token_encoder(path: str) -> TokenEncoder:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TokenEncoder(path)


class FrameWriter:
    """Writes one file, a frame at a time."""

    def __init__(self, path: str):
        system, inner = locate(path)
        system.create_dir(inner.rpartition("/")[0], recursive=True)
        self.file, self.press = system.open_output_stream(inner, compression=None), zstandard.ZstdCompressor(level=3)
        self.table, self.doc_ids = [], []

    def add(self, doc_id: int, data: bytes) -> None:
        frame = self.press.compress(data)
        self.file.write(frame)
        self.table.append((len(frame), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))
        self.doc_ids.append(doc_id)

    def close(self) -> None:
        ids = np.array(self.doc_ids, "<i8").tobytes()
        table = np.array(self.table, "<u4").tobytes()
        self.file.write(struct.pack("<II", _SKIPPABLE, len(ids)) + ids)
        self.file.write(struct.pack("<II", _SEEK_TABLE, len(table) + _FOOTER.size) + table)
        self.file.write(_FOOTER.pack(len(self.table), 0x80, _SEEKABLE))
        self.file.close()


class FrameReader:
    """Reads chosen documents of one file."""

    def __init__(self, path: str):
        system, inner = locate(path)
        self.file = system.open_input_file(inner)
        end = self.file.size()
        n, _, magic = _FOOTER.unpack(self.file.read_at(_FOOTER.size, end - _FOOTER.size))
        if magic != _SEEKABLE:
            raise ValueError(f"{path} has no seek table")
        table_at = end - _FOOTER.size - 12 * n
        self.table = np.frombuffer(self.file.read_at(12 * n, table_at), "<u4").reshape(-1, 3).astype(np.int64)
        self.doc_ids = np.frombuffer(self.file.read_at(8 * n, table_at - 8 - 8 * n), "<i8")
        self.starts = np.cumsum(self.table[:, 0]) - self.table[:, 0]

    def read(self, frame: int) -> bytes:
        """The ids of the document in this frame."""
        packed, size, check = self.table[frame].tolist()
        data = zstandard.ZstdDecompressor().decompress(self.file.read_at(packed, int(self.starts[frame])), max_output_size=size) if size else b""
        if xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != check:
            raise ValueError(f"frame {frame} is damaged")
        return data


def write_token_files(documents: DataFrame, out_dir: str, model_path: str, end_id: int = END_ID) -> DataFrame:
    """Encode all documents into files below ``out_dir``; one row per file, ``part`` giving their
    order, with its ``path`` and the number of ids it holds."""

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, writer, total = TaskContext.get().partitionId(), None, 0
        path = f"{out_dir}/part-{part:06d}-{uuid.uuid4().hex}.zst"
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            texts, ids = batch["text"].tolist(), batch["doc_id"].tolist()
            for some in chunks(texts, BATCH_CHARS):
                for doc_id, found in zip(ids[some], token_encoder(model_path).encode(texts[some])):
                    writer = writer or FrameWriter(path)
                    writer.add(doc_id, found.tobytes() + end)
                    total += len(found) + 1
        token_encoder(model_path).words.clear()  # Spark keeps the worker for other tasks
        if writer:
            writer.close()
            yield pd.DataFrame({"part": [part], "path": [path], "n_ids": [total]})

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return stage(ordered.mapInPandas(write, "part int, path string, n_ids long"), "token-files")


def read_token_files(files: DataFrame) -> DataFrame:
    """Of every document in the files: ``doc_id``, its ``start`` among the ids of all files,
    ``n_tokens`` and ``ids_crc32``."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, start in zip(batch["path"], batch["start"]):
                reader = FrameReader(path)
                counts = reader.table[:, 1] // 4
                checks = [zlib.crc32(reader.read(i)) for i in range(len(counts))]
                yield pd.DataFrame({"doc_id": reader.doc_ids, "start": start + np.cumsum(counts) - counts, "n_tokens": counts, "ids_crc32": checks})

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    placed = files.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))
    spread = placed.repartition(max(1, files.count()), "part")
    return spread.mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the ids of every document to files, and list what the files hold."""
    model_path = os.path.join(os.environ["TOKENIZER_DIR"], MODEL)
    return read_token_files(write_token_files(read_source(spark, source_dir, "documents"), new_run_dir(spark, "token_files"), model_path))
