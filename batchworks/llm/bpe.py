"""Byte-level BPE encoding and decoding in batches.

The words of many texts are merged together: their symbols lie in one flat
array, every round looks all neighbouring pairs up by binary search over the
sorted pair keys, and each word merges its pair of the lowest rank.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from batchworks.llm.textbytes import flat_utf8, row_groups

#: How a text is cut into words before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words remembered by one task, and bytes of text handled at a time.
REMEMBERED, GROUP_BYTES = 300_000, 4 << 20
NO_RANK = np.iinfo(np.int32).max


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in vocabulary files:
    printable Latin-1 characters for themselves, the other bytes in order from
    code point 256."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


def gather(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Positions of the runs ``starts[i] .. starts[i] + sizes[i]``, end to end."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))


class Vocabulary:
    """Merge ranks and token bytes read from a tokenizer's JSON text."""

    def __init__(self, text: str) -> None:
        file = json.loads(text)
        ids: dict[str, int] = file["model"]["vocab"]
        letters = byte_letters()
        merges = [m if isinstance(m, list) else m.split(" ") for m in file["model"]["merges"]]
        pairs = np.array([(ids[a] << 32) | ids[b] for a, b in merges], np.int64)
        order = np.argsort(pairs, kind="stable")
        self.keys = pairs[order]
        self.ranks = order.astype(np.int32)
        self.merged = np.array([ids[a + b] for a, b in merges], np.int32)[order]
        self.byte_ids = np.array([ids[c] for c in letters], np.int32)
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        value = {c: b for b, c in enumerate(letters)}
        spelled = {i: bytes(value[c] for c in t) for t, i in ids.items() if t not in self.special}
        spelled |= {i: t.encode() for t, i in self.special.items()}
        tokens = [spelled.get(i, b"") for i in range(max(spelled) + 1)]
        self.sizes = np.array([len(t) for t in tokens], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of the words end to end, and each word's count of them."""
        sizes = np.array([len(w) for w in words], np.int64)
        symbols = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), sizes)
        done_symbols, done_words = [], []
        while len(symbols):
            keys = (symbols[:-1].astype(np.int64) << 32) | symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            known = (self.keys[at] == keys) & (word[:-1] == word[1:])
            rank = np.append(np.where(known, self.ranks[at], NO_RANK), NO_RANK)
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            lowest = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, len(word))))
            settled = lowest == NO_RANK
            if settled.any():
                done_symbols.append(symbols[settled])
                done_words.append(word[settled])
            chosen = (rank == lowest) & ~settled
            # Of pairs that overlap, as in "aaa", every other one merges.
            place = np.arange(len(chosen))
            run_start = np.maximum.accumulate(np.where(chosen & ~np.append(False, chosen[:-1]), place, 0))
            chosen &= (place - run_start) % 2 == 0
            left = np.flatnonzero(chosen)
            symbols[left] = self.merged[at[left]]
            stay = ~settled
            stay[left + 1] = False
            symbols, word = symbols[stay], word[stay]
        symbols = np.concatenate(done_symbols) if done_symbols else np.zeros(0, np.int32)
        word = np.concatenate(done_words) if done_words else np.zeros(0, np.int64)
        return symbols[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(words))

    def decode(self, ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of runs of ids end to end, and where each run starts."""
        sizes = self.sizes[ids]
        ends = np.append(0, np.cumsum(sizes))
        return self.bytes[gather(self.starts[ids], sizes)], ends[starts]


class Encoder(dict):
    """Numbers words as they come up and keeps the tokens of each."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.split_words = regex.compile(WORDS).findall
        self.split_special = regex.compile(f"({'|'.join(map(regex.escape, vocabulary.special))})").split if vocabulary.special else None
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.fresh: list[str] = []
        self.ids, self.sizes = np.zeros(0, np.int32), np.zeros(0, np.int64)

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        self.fresh.append(word)
        return number

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of the texts end to end, and where each text starts."""
        if len(self) > REMEMBERED:
            self.forget()
        numbers: list[int] = []
        ends = [0]
        for text in texts:
            parts = self.split_special(text) if self.split_special else [text]
            for at, part in enumerate(parts):
                if at % 2:
                    numbers.append(-1 - self.vocabulary.special[part])
                else:
                    numbers.extend(map(self.__getitem__, self.split_words(part)))
            ends.append(len(numbers))
        if self.fresh:
            ids, sizes = self.vocabulary.merge([w.encode() for w in self.fresh])
            self.ids, self.sizes = np.concatenate([self.ids, ids]), np.concatenate([self.sizes, sizes])
            self.starts = np.cumsum(self.sizes) - self.sizes
            self.fresh = []
        word = np.array(numbers, np.int64)
        if not len(word):
            return np.zeros(0, np.int32), np.zeros(len(ends), np.int64)
        special = word < 0
        plain = np.where(special, 0, word)
        sizes = np.where(special, 1, self.sizes[plain] if len(self.sizes) else 1)
        where = gather(np.where(special, 0, self.starts[plain] if len(self.sizes) else 0), sizes)
        ids = self.ids[where] if len(self.ids) else np.zeros(len(where), np.int32)
        total = np.append(0, np.cumsum(sizes))
        ids[total[:-1][special]] = -1 - word[special]
        return ids, total[np.array(ends)]


def _binary(data: np.ndarray, starts: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.Array.from_buffers(kind, len(starts) - 1, [None, pa.py_buffer(starts.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))])


def encode(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """``doc_id, ids``: every whole text as token ids, packed as little-endian
    unsigned 32-bit integers. Strings of special tokens in a text become those
    tokens. Null and empty texts have no ids. ``tokenizer_json`` is the text of
    a byte-level BPE file in the tokenizers library's format."""
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary(tokenizer_json))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        for batch in batches:
            _, starts = flat_utf8(batch["text"])
            for first, last in row_groups(starts, GROUP_BYTES):
                texts = [t or "" for t in batch["text"].slice(first, last - first).to_pylist()]
                ids, ends = encoder.encode(texts)
                packed = _binary(ids.astype("<u4").view(np.uint8), ends * 4, pa.binary())
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(first, last - first), packed], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids binary")


def decode(encoded: DataFrame, tokenizer_json: str) -> DataFrame:
    """``doc_id, ids, text``: packed token ids back to text. Bytes that are not
    UTF-8 become the replacement character; null ids give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(Vocabulary(tokenizer_json))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed, starts = flat_utf8(batch["ids"])
            for first, last in row_groups(starts, GROUP_BYTES):
                own = starts[first : last + 1] - starts[first]
                ids = np.frombuffer(packed[starts[first] : starts[last]].tobytes(), "<u4").astype(np.int64)
                data, ends = shared.value.decode(ids, own // 4)
                text = data.tobytes()
                try:
                    text.decode()
                    texts = _binary(data, ends, pa.string())
                except UnicodeDecodeError:
                    texts = pa.array([text[a:b].decode(errors="replace") for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.string())
                rows = batch.slice(first, last - first)
                yield pa.RecordBatch.from_arrays([rows["doc_id"], rows["ids"], texts], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, text string")
