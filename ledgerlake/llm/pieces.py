"""SentencePiece encoding and decoding of whole texts with a byte-pair model.

A dynamic programme over the characters of many words at once finds the pieces.  Of each prefix
of a word it stores the last piece, as a pointer back to where that piece begins.  A piece may
follow another only if merging by rank would never have joined characters across their border,
and that leaves one choice per prefix, so the ids equal those of the model's own library.
Words of all lengths advance together, and substring hashes probe the sorted keys of the pieces.

Characters without a piece are spelled in bytes.  So is the mark that the model file writes for
a space, when a text itself contains it; decoding therefore restores every text exactly.  Null texts count as
empty and have no ids.
"""

import os
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ledgerlake.llm.distinct_words import join_ids, number_words
from ledgerlake.llm.text import chunks, mix
from ledgerlake.sources.tables import read_source

MODEL = "piece_bpe_32k.model"
SPACE = "▁"
CACHED_WORDS = 400_000
CACHED_LENGTH = 64
FILTER_BITS = 20
BATCH_CHARS = 1 << 20
_BASE = np.uint64(0x100000001B3)
_NONE = -1


def merge(word: str, rank: dict[str, int]) -> list[str]:
    """Join adjacent parts of a word, lowest rank first and leftmost among equals, until one or
    two parts are left or no join is known."""
    parts = list(word)
    while len(parts) > 2:
        best = min((rank.get(a + b, 1 << 30), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
        if best[0] == 1 << 30:
            break
        parts[best[1] : best[1] + 2] = ["".join(parts[best[1] : best[1] + 2])]
    return parts


class PieceModel:
    """The pieces of a model file, ready for encoding and decoding batches of texts."""

    def __init__(self, path: str):
        file = SentencePieceProcessor(model_file=path)
        ids = range(file.vocab_size())
        names = [file.id_to_piece(i).replace(SPACE, " ") for i in ids]
        plain = [i for i in ids if not (file.is_control(i) or file.is_unknown(i) or file.is_byte(i))]
        by_name = {names[i]: i for i in plain}
        ranks = {names[i]: int(-file.get_score(i)) for i in plain if len(names[i]) > 1}
        self.bytes = [file.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.longest = max(map(len, by_name))
        self.rank = np.full(len(names), _NONE)
        self.left, self.right, self.size = (np.zeros(len(names), np.int64) for _ in range(3))
        known = []
        for name, i in by_name.items():
            parts = merge(name, ranks)
            if len(name) == 1 or len(parts) == 2 and all(p in by_name for p in parts):
                known.append(i)
                self.size[i] = len(name)
                if len(name) > 1:
                    self.rank[i], self.left[i], self.right[i] = ranks[name], by_name[parts[0]], by_name[parts[1]]
        self.power = np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(2 * self.longest, _BASE)]))
        self.hash = np.zeros(len(names), np.uint64)
        for i in known:
            codes = np.frombuffer(names[i].encode("utf-32-le"), np.uint32).astype(np.uint64)
            self.hash[i] = ((codes + np.uint64(1)) * self.power[: len(codes)]).sum()
        keys = mix(self.hash[known])
        order = np.argsort(keys)
        self.keys, self.ids = keys[order], np.array(known)[order]
        self.filled = np.zeros(1 << FILTER_BITS, bool)
        self.filled[self.keys >> np.uint64(64 - FILTER_BITS)] = True
        self.pairs = {a + b for name in by_name for a, b in zip(name, name[1:])}
        spelled = [b"" if file.is_control(i) else n.encode() for i, n in enumerate(names)]
        for b, i in enumerate(self.bytes):
            spelled[i] = bytes([b])
        self.spelled, self.spelled_size = np.frombuffer(b"".join(spelled), np.uint8), np.array([len(b) for b in spelled])
        self.spelled_start = np.cumsum(self.spelled_size) - self.spelled_size
        self.words: dict[str, bytes] = {}

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """The pieces with these hashes, or _NONE."""
        found, hashes = np.full(len(hashes), _NONE), mix(hashes)
        likely = np.flatnonzero(self.filled[hashes >> np.uint64(64 - FILTER_BITS)])
        at = np.minimum(np.searchsorted(self.keys, hashes[likely]), len(self.keys) - 1)
        found[likely] = np.where(self.keys[at] == hashes[likely], self.ids[at], _NONE)
        return found

    def _fits(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Whether each pair of pieces can stand side by side.

        Undo the later of the two last merges, again and again, and see whether the parts at the
        border would have been joined before it."""
        fits = np.ones(len(first), bool)
        rows = np.flatnonzero((first >= 0) & (second >= 0))
        a, b = first[rows], second[rows]
        limit = np.full(len(rows), 1 << 30)
        while len(rows):
            joined = self._find(self.hash[a] + self.power[self.size[a]] * self.hash[b])
            crossed = (joined >= 0) & (self.rank[joined] < limit)
            fits[rows[crossed]] = False
            on = ~crossed & ((self.rank[a] >= 0) | (self.rank[b] >= 0))
            rows, a, b = rows[on], a[on], b[on]
            undo_a = self.rank[a] > self.rank[b]
            limit = np.where(undo_a, self.rank[a], self.rank[b] + 1)
            a, b = np.where(undo_a, self.right[a], a), np.where(undo_a, b, self.left[b])
        return fits

    def _cut(self, word: str) -> list[str]:
        """Cut a long word wherever no piece has the two characters side by side."""
        cuts = [0, *(i for i in range(1, len(word)) if word[i - 1 : i + 1] not in self.pairs), len(word)]
        return [word[i:j] for i, j in zip(cuts, cuts[1:])]

    def encode_words(self, words: Sequence[str]) -> list[bytes]:
        """The piece ids of each word, of at least one character, as 32-bit integers."""
        if not words:
            return []
        order = sorted(range(len(words)), key=lambda i: -len(words[i]))
        size = np.array([len(words[i]) for i in order])
        start = np.cumsum(size) - size
        codes = np.frombuffer("".join(words[i] for i in order).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        last, back = np.full(len(codes), _NONE), np.zeros(len(codes), np.int64)
        for end in range(1, int(size.max()) + 1):
            open_rows = start[: np.searchsorted(-size, -end, "right")]
            hashes, found = np.zeros(len(open_rows), np.uint64), []
            for length in range(1, min(end, self.longest) + 1):
                hashes = hashes * _BASE + codes[open_rows + end - length] + np.uint64(1)
                found.append(self._find(hashes))
            best, steps = np.full(len(open_rows), _NONE), np.zeros(len(open_rows), np.int64)
            for length in range(len(found), 0, -1):
                maybe = np.flatnonzero((found[length - 1] >= 0) & (steps == 0))
                if length < end and len(maybe):
                    maybe = maybe[self._fits(last[open_rows[maybe] + end - length - 1], found[length - 1][maybe])]
                best[maybe], steps[maybe] = found[length - 1][maybe], length
            unknown = np.flatnonzero(steps == 0)
            best[unknown], steps[unknown] = -2 - codes[open_rows[unknown] + end - 1].astype(np.int64), 1
            last[open_rows + end - 1], back[open_rows + end - 1] = best, steps
        at, reached, word_start = start + size - 1, np.zeros(len(codes), bool), np.repeat(start, size)
        while len(at):
            reached[at] = True
            first = back[at] > at - word_start[at]
            at = (at - back[at])[~first]
        ids = last[reached]
        counts = np.add.reduceat(reached, start, dtype=np.int64)
        unspelled = np.logical_or.reduceat(ids < 0, np.cumsum(counts) - counts)
        packed, at = ids.astype("<i4").tobytes(), 0
        result = [b""] * len(words)
        for i, length, odd in zip(order, (4 * counts).tolist(), unspelled.tolist()):
            result[i] = packed[at : at + length]
            if odd:
                own = ids[at // 4 : (at + length) // 4].tolist()
                spelled = [[i] if i >= 0 else [self.bytes[b] for b in chr(-2 - i).encode()] for i in own]
                result[i] = np.array([i for s in spelled for i in s], "<i4").tobytes()
            at += length
        return result

    def _learn(self, words: set[str]) -> None:
        """Encode words that have not been seen yet, and keep their ids.

        A last character that no piece joins to the one before it, mostly punctuation, is encoded
        apart, so that a word costs the same work with and without it only once."""
        ended = [w for w in words if len(w) > 2 and w[-2:] not in self.pairs]
        new = words.difference(ended).union((w[:-1] for w in ended), (w[-1] for w in ended)).difference(self.words)
        parts = [(w, p) for w in new for p in (self._cut(w) if len(w) > CACHED_LENGTH else [w])]
        for (word, _), ids in zip(parts, self.encode_words([p for _, p in parts])):
            self.words[word] = self.words.get(word, b"") + ids
        for word in ended:
            self.words[word] = self.words[word[:-1]] + self.words[word[-1]]

    def encode(self, texts: Sequence[str | None]) -> list[np.ndarray]:
        """The ids of each text."""
        result = []
        for part in chunks(texts, BATCH_CHARS):
            words, number, size = number_words([f" {t}" if t else "" for t in texts[part]])
            fresh = {w for w in words if w not in self.words}
            if len(self.words) + len(fresh) > CACHED_WORDS:
                fresh, self.words = set(words), {}
            self._learn(fresh - {""})
            result += join_ids([self.words.get(w, b"") for w in words], number, size)
            for word in [w for w in words if len(w) > CACHED_LENGTH]:
                self.words.pop(word, None)
        return result

    def decode(self, ids: Sequence[np.ndarray]) -> list[bytes]:
        """The text of each list of ids, in UTF-8."""
        count = np.array([len(row) for row in ids], np.int64)
        number = np.concatenate([np.zeros(0, np.int64), *ids]).astype(np.int64)
        length = self.spelled_size[number]
        end = np.cumsum(length)
        joined = self.spelled[np.repeat(self.spelled_start[number] - end + length, length) + np.arange(length.sum())].tobytes()
        borders = np.concatenate([[0], end])[np.concatenate([[0], np.cumsum(count)])].tolist()
        return [joined[a + 1 : b] for a, b in zip(borders, borders[1:])]


@lru_cache(2)
def piece_model(path: str) -> PieceModel:
    return PieceModel(path)


def decode(ids: Column, model_path: str) -> Column:
    """The text of each list of piece ids."""

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([t.decode("utf-8", "replace") for t in piece_model(model_path).decode([() if x is None else x for x in batch])], dtype=object)

    return F.pandas_udf(run, "string")(ids)


def encoded(documents: DataFrame, tokenizer_dir: str | None = None, check: bool = False) -> DataFrame:
    """``doc_id``, the number of pieces and the ids of every document.  With ``check``, the ids are decoded
    again in the same pass, and ``restored`` says whether they give the text."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(path)
        for batch in batches:
            texts = batch.column("text")
            for part in chunks(texts.to_pylist(), BATCH_CHARS):
                own = [t or "" for t in texts[part].to_pylist()]
                ids = model.encode(own)
                count = np.array([len(i) for i in ids], np.int32)
                lists = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(count)]).astype(np.int32), np.concatenate(ids))
                columns = {"doc_id": batch.column("doc_id")[part], "n_pieces": pa.array(count), "ids": lists}
                if check:
                    columns["restored"] = pa.array([a == b.encode() for a, b in zip(model.decode(ids), own)])
                yield pa.RecordBatch.from_pydict(columns)
        model.words.clear()  # Spark keeps the worker for other tasks

    key = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {key}, n_pieces int, ids array<int>" + ", restored boolean" * check)


def piece_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode every document, decode its ids, and say whether its text came back."""
    return encoded(read_source(spark, source_dir, "documents"), check=True)
