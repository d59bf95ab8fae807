"""Toxicity scores from a small convolutional text classifier.

Words are hashed by their beginnings, so that the forms of an insult share an
embedding; those that fewer than three training texts hold count as no word. Filters over one, two and three neighbouring
words are followed by the maximum over the whole text and a logistic layer.
The model is trained in numpy on a bounded sample of labelled texts. Its
threshold is calibrated for each language; which language a text is in is
guessed from its words, so a score depends on the text alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchworks.llm.textbytes import flat_utf8, hashed_sample, row_groups
from batchworks.llm.words import WordNumbers, frequent_words

SIZE, FILTERS, WIDTHS = 12, 8, (1, 2, 3)
GAP = max(WIDTHS) - 1
#: A text at its language's threshold scores this.
THRESHOLD = 0.3
#: Labelled texts per label that are trained on.
SAMPLE_ROWS = 2500
#: Training texts that must hold a word, and what a clean text that is flagged
#: counts against a toxic one that is missed.
LEAST_TEXTS, FALSE_ALARM = 3, 2


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class ToxicityModel:
    """``known``: sorted hashes of the words that have embeddings; ``embeddings``:
    word x size, from row 1; ``filters``: one (width x size x filters)
    array per width; ``weights`` and ``bias`` of the last layer; ``languages``:
    word x language log-likelihoods; ``thresholds``: logit per language."""

    known: np.ndarray
    embeddings: np.ndarray
    filters: list[np.ndarray]
    weights: np.ndarray
    bias: float
    languages: np.ndarray
    thresholds: np.ndarray

    def responses(self, words: np.ndarray) -> np.ndarray:
        """Filter values at each word; those that reach past the end see zeros."""
        padded = self.embeddings[np.append(words, np.zeros(GAP, words.dtype))]
        n = len(words)
        return np.concatenate([sum(padded[j : j + n] @ f[j] for j in range(len(f))) for f in self.filters], axis=1)

    def logits(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        best = np.maximum(np.maximum.reduceat(self.responses(words), starts[:-1], axis=0), 0)
        return best @ self.weights + self.bias

    def language(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return np.add.reduceat(self.languages[words], starts[:-1], axis=0).argmax(axis=1)

    def scores(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """0 to 1; :data:`THRESHOLD` where the text's language has its threshold."""
        shift = self.thresholds[self.language(words, starts)] - np.log(THRESHOLD / (1 - THRESHOLD))
        return _sigmoid(self.logits(words, starts) - shift)


def train(texts: list[bytes], toxic: np.ndarray, languages: list[str], epochs: int = 12, seed: int = 7) -> ToxicityModel:
    """Fit the classifier by Adam on whole texts; a fifth of them is kept back
    to choose each language's threshold."""
    rng = np.random.default_rng(seed)
    known = frequent_words(texts, LEAST_TEXTS)
    words, starts = WordNumbers(known).read(texts, GAP)
    count = len(known) + 1
    names = sorted(set(languages)) or [""]
    own = np.array([names.index(x) for x in languages], np.int64)
    counts = np.zeros((count, len(names)), np.float32)
    np.add.at(counts, (words, np.repeat(own, np.diff(starts))), 1)
    counts[0] = 0
    likelihood = np.log((counts + 0.1) / (counts.sum(axis=0) + 0.1 * count))
    likelihood[0] = 0
    f32 = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
    model = ToxicityModel(
        known,
        f32(count, SIZE) * 0.01,
        [f32(w, SIZE, FILTERS) for w in WIDTHS],
        np.abs(f32(FILTERS * len(WIDTHS))),
        -1.0,
        likelihood.astype(np.float32),
        np.zeros(len(names)),
    )
    model.embeddings[0] = 0
    if not len(texts) or toxic.min() == toxic.max():
        model.weights[:], model.bias = 0, 4.0 if len(texts) and toxic[0] else -4.0
        return model
    held = np.arange(len(texts)) % 5 == 4
    fit = np.flatnonzero(~held)
    balance = np.where(toxic == 1, 0.5 / max(toxic[fit].mean(), 1e-6), 0.5 / max(1 - toxic[fit].mean(), 1e-6))
    params = [model.embeddings, *model.filters, model.weights]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    step, batch = 0, 32
    for _ in range(max(epochs, min(60, 6000 // len(fit)))):
        rng.shuffle(fit)
        for at in range(0, len(fit), batch):
            rows = fit[at : at + batch]
            sizes = np.diff(starts)[rows]
            ends = np.append(0, np.cumsum(sizes))
            some = words[np.repeat(starts[rows] - ends[:-1], sizes) + np.arange(ends[-1])]
            value = model.responses(some)
            place = np.stack([a + value[a:b].argmax(axis=0) for a, b in zip(ends[:-1], ends[1:], strict=True)])
            best = np.take_along_axis(value, place, axis=0)
            hidden = np.maximum(best, 0)
            error = ((_sigmoid(hidden @ model.weights + model.bias) - toxic[rows]) * balance[rows] / len(rows)).astype(np.float32)
            back = error[:, None] * model.weights * (best > 0)
            grads = [np.zeros_like(p) for p in params[1:-1]] + [hidden.T @ error + 1e-4 * model.weights]
            touched, slopes = [], []
            padded = np.append(some, np.zeros(GAP, some.dtype))
            for k, f in enumerate(model.filters):
                columns = slice(k * FILTERS, (k + 1) * FILTERS)
                for j in range(len(f)):
                    bucket = padded[place[:, columns] + j]
                    grads[k][j] = np.einsum("df,dfs->sf", back[:, columns], model.embeddings[bucket])
                    touched.append(bucket.ravel())
                    slopes.append((back[:, columns, None] * f[j].T).reshape(-1, SIZE))
            step += 1
            rate = 0.01 * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
            bucket, where = np.unique(np.concatenate(touched), return_inverse=True)
            slope = np.zeros((len(bucket), SIZE), np.float32)
            np.add.at(slope, where, np.concatenate(slopes))
            slope[bucket == 0] = 0
            for p, (m, v), g, rowset in zip(params, moments, [slope, *grads], [bucket, *[slice(None)] * len(grads)], strict=True):
                m[rowset] = 0.9 * m[rowset] + 0.1 * g
                v[rowset] = 0.999 * v[rowset] + 0.001 * g * g
                p[rowset] -= rate * m[rowset] / (np.sqrt(v[rowset]) + 1e-2)
            model.bias -= 0.01 * float(error.sum())
    logits = np.concatenate([model.logits(words[starts[a] : starts[b]], starts[a : b + 1] - starts[a]) for a, b in zip(range(0, len(texts), 64), [*range(64, len(texts), 64), len(texts)], strict=True)])
    common = _threshold(logits[held], toxic[held])
    for k in range(len(names)):
        mine = held & (own == k)
        enough = min((toxic[mine] == 1).sum(), (toxic[mine] == 0).sum()) >= 20
        model.thresholds[k] = _threshold(logits[mine], toxic[mine]) if enough else common
    return model


def _threshold(logits: np.ndarray, toxic: np.ndarray) -> float:
    """The logit with the best weighted sum of toxic texts found and clean ones
    left alone, in the middle of the widest step that has it; 0 without both
    labels."""
    if not len(toxic) or toxic.min() == toxic.max():
        return 0.0
    cuts = np.sort(logits)
    middles, width = (cuts[1:] + cuts[:-1]) / 2, np.diff(cuts)
    right = [(logits[toxic == 1] > c).mean() + FALSE_ALARM * (logits[toxic == 0] <= c).mean() for c in middles]
    return float(middles[np.lexsort((-width, -np.round(right, 6)))[0]])


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> tuple[list[bytes], np.ndarray, list[str]]:
    """About ``rows`` labelled texts of each label. ``docs`` needs ``doc_id,
    text, lang``, ``labels`` ``doc_id, toxic``. The chosen labels, whose number
    ``rows`` bounds, are sent to where the texts are."""
    chosen = hashed_sample(labels.where(F.col("toxic").isin(0, 1)).select("doc_id", "toxic"), "toxic", rows)
    texts = docs.where(F.col("text").isNotNull()).select("doc_id", "text", "lang")
    found = sorted(texts.join(F.broadcast(chosen), "doc_id").collect(), key=lambda r: r["doc_id"])
    return [r["text"].encode() for r in found], np.array([r["toxic"] for r in found], np.int64), [r["lang"] or "" for r in found]


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``toxicity``, 0 to 1, from each whole text. From
    :data:`THRESHOLD` on a text counts as toxic. Null and empty texts are
    scored like a text without words. A column of that name is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("toxicity")
    schema = docs.select("*", F.lit(0.0).alias("toxicity")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = WordNumbers(shared.value.known)
        for batch in batches:
            data, starts = flat_utf8(batch["text"])
            for first, last in row_groups(starts, 1 << 20):
                texts = [data[a:b].tobytes() for a, b in zip(starts[first:last], starts[first + 1 : last + 1], strict=True)]
                scores = shared.value.scores(*numbers.read(texts, GAP))
                rows = batch.slice(first, last - first)
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(scores.astype(np.float64))], [*batch.schema.names, "toxicity"])

    return docs.mapInArrow(run, schema)
