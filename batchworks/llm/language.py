"""Language identification by error-correcting output codes.

Every language has a codeword of bits. One binary classifier per bit reads
hashed three-byte sequences of a text; the answer is the language whose
codeword the classifiers' outputs miss least, each bit weighted by how well
its classifier does.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchworks.llm.textbytes import flat_utf8, hashed_sample, row_groups

BUCKETS = 1 << 13
#: Texts per language that are trained on, and the longest of them.
SAMPLE_ROWS, SAMPLE_BYTES = 400, 20_000
LOWER = np.array([c + 32 if 65 <= c <= 90 else 32 if c < 65 else c for c in range(256)], np.uint32)


def codewords(languages: int, seed: int = 3) -> np.ndarray:
    """A row of -1 and 1 per language: every way to split up to five of them
    in two, or for more the best separated of a number of random codes."""
    if languages <= 5:
        bits = max(1, 2 ** (languages - 1) - 1)
        return np.array([[1 if (b >> k) & 1 or k == languages - 1 else -1 for b in range(bits)] for k in range(languages)])
    rng, width = np.random.default_rng(seed), int(np.ceil(10 * np.log2(languages)))
    codes = [np.where(rng.random((languages, width)) < 0.5, -1, 1) for _ in range(200)]
    return max(codes, key=lambda c: -(c @ c.T - 2 * width * np.eye(languages)).max())


def sequences(data: np.ndarray) -> np.ndarray:
    """Bucket of the three bytes from each place on. A-Z count as a-z; digits
    and ASCII punctuation before them as spaces."""
    x = LOWER[np.concatenate([data, np.full(2, 32, np.uint8)])]
    return ((x[:-2] * np.uint32(0x9E3779B1) ^ x[1:-1] * np.uint32(0x85EBCA6B) ^ x[2:] * np.uint32(0xC2B2AE35)) >> np.uint32(19)).astype(np.int64)


@dataclass
class LanguageModel:
    """``weights``: bucket x bit, plus ``bias``; ``trust``: weight of each bit."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    trust: np.ndarray

    def predict(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Number, score and ambiguity of each text's language. The score is
        the language's share of ``exp(-loss)`` over all languages; a text is
        ambiguous where the runner-up has at least half the winner's share."""
        sizes = np.diff(starts)
        sums = np.zeros((len(sizes), self.weights.shape[1]))
        filled = sizes > 0
        if filled.any():
            # Two spaces behind every text, as in training, keep its last
            # sequences from reaching into the next one.
            place = np.arange(len(data)) + 2 * np.repeat(np.arange(len(sizes)), sizes)
            spaced = np.full(len(data) + 2 * len(sizes), 32, np.uint8)
            spaced[place] = data
            sums[filled] = np.add.reduceat(self.weights[sequences(spaced)[place]], starts[:-1][filled], axis=0)
        outputs = sums / np.sqrt(np.maximum(sizes, 1))[:, None] + self.bias
        loss = np.logaddexp(0, -outputs[:, None, :] * self.codes) @ self.trust
        share = np.exp(loss.min(axis=1, keepdims=True) - loss)
        share /= share.sum(axis=1, keepdims=True)
        ordered = np.sort(share, axis=1)
        second = ordered[:, -2] if share.shape[1] > 1 else np.zeros(len(share))
        return share.argmax(axis=1), ordered[:, -1], second * 2 >= ordered[:, -1]


def train(texts: list[bytes], languages: list[str], rounds: int = 250) -> LanguageModel:
    """Fit all bit classifiers at once: logistic regression by Adam."""
    names = sorted(set(languages))
    codes = codewords(len(names)) if names else np.ones((1, 1), int)
    bits = codes.shape[1]
    model = LanguageModel(names or ["und"], codes, np.zeros((BUCKETS, bits), np.float32), np.zeros(bits), np.ones(bits) / bits)
    if len(names) < 2:
        return model
    features = np.zeros((len(texts), BUCKETS), np.float32)
    for row, text in zip(features, texts, strict=True):
        row += np.bincount(sequences(np.frombuffer(text, np.uint8)), minlength=BUCKETS) / np.sqrt(max(len(text), 1))
    target = codes[[names.index(x) for x in languages]]
    weights, bias = np.zeros((BUCKETS, bits), np.float32), np.zeros(bits)
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, rounds + 1):
        slope = -target / (1 + np.exp(np.clip(target * (features @ weights + bias), -30, 30))) / len(texts)
        gradient = features.T @ slope.astype(np.float32) + 1e-5 * weights
        mean, spread = 0.9 * mean + 0.1 * gradient, 0.99 * spread + 0.01 * gradient**2
        weights -= 0.02 * mean / (1 - 0.9**step) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-6)
        bias -= 0.1 * slope.sum(axis=0)
    right = ((features @ weights + bias) * target > 0).mean(axis=0)
    trust = np.log((right + 0.01) / (1.01 - right)).clip(0.01)
    return LanguageModel(names, codes, weights.astype(np.float32), bias, trust / trust.sum() * 3)


def language_sample(docs: DataFrame, rows: int = SAMPLE_ROWS) -> tuple[list[bytes], list[str]]:
    """About ``rows`` texts of every language in ``lang``."""
    known = docs.where(F.col("lang").isNotNull() & (F.octet_length("text") <= SAMPLE_BYTES)).select("doc_id", "text", "lang")
    found = sorted(hashed_sample(known, "lang", rows).collect(), key=lambda r: r["doc_id"])
    return [r["text"].encode() for r in found], [r["lang"] for r in found]


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score, ambiguous`` from each whole text. Null texts
    and those without a letter are ``und`` with score 0."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array(shared.value.languages, object)
        for batch in batches:
            data, starts = flat_utf8(batch["text"])
            for first, last in row_groups(starts, 1 << 19):
                own = starts[first : last + 1] - starts[first]
                found, score, ambiguous = shared.value.predict(data[starts[first] : starts[last]], own)
                rows = batch.slice(first, last - first)
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], rows["lettered"], pa.array(names[found], pa.string()), pa.array(score), pa.array(ambiguous)],
                    ["doc_id", "lettered", "lang_pred", "score", "ambiguous"],
                )

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return (
        docs.select("doc_id", "text", lettered.alias("lettered"))
        .mapInArrow(run, "doc_id long, lettered boolean, lang_pred string, score double, ambiguous boolean")
        .select(
            "doc_id",
            F.when(F.col("lettered"), F.col("lang_pred")).otherwise("und").alias("lang_pred"),
            F.when(F.col("lettered"), F.col("score")).otherwise(0.0).alias("score"),
            (F.col("ambiguous") | ~F.col("lettered")).alias("ambiguous"),
        )
    )
