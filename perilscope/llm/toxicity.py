"""Toxicity scores from a convolutional text classifier, trained in numpy and applied to whole texts.

A word's embedding joins hashed vectors of the word and of its two first parts. Filters over one, two
and three neighbouring words run along the text; each filter's largest response feeds a logistic unit.
The embeddings start from how often a hash occurs in toxic and other texts of one half of the examples,
and the network learns from the other half, so that a rare word of one text can't pass for a sign.

Scores are calibrated by language: the text's own words name the most likely of the languages in the
examples, and that language's threshold, chosen on the examples, is moved to 0.5.

Texts that are null, empty or of white space alone have no words and score 0. Examples that hold one
label only, or none, give a classifier that scores every text with 0.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from perilscope.llm.samples import balanced_labels

BUCKETS = 1 << 17
#: Parts of a word that have vectors of their own: all of it, and so many bytes from its start.
PARTS = (None, 6, 4)
WIDTHS = (1, 2, 3)
#: Embedded words that a worker remembers.
REMEMBERED_WORDS = 300_000
SPACE = re.compile(rb"\s")
EDGES = b"\"'.,;:!?()[]#*$%&|<>"


def hashes(word: bytes) -> list[int]:
    """Rows of the embedding table for a word without its surrounding punctuation."""
    word = word.strip(EDGES) or word
    return [xxh3_64_intdigest(word[:size], seed=k) % BUCKETS for k, size in enumerate(PARTS)]


@dataclass
class Classifier:
    """Trained weights. ``vectors``: by hash; ``languages``: log-likelihood of each language by hash."""

    vectors: np.ndarray
    filters: list[np.ndarray]
    biases: list[np.ndarray]
    weights: np.ndarray
    bias: float
    languages: np.ndarray
    thresholds: np.ndarray

    @cached_property
    def known(self) -> "EmbeddedWords":
        return EmbeddedWords(self)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "known"}

    def score(self, text: str | None, size: int = 1 << 18) -> float:
        """Probability of the toxic label, with the language's threshold at 0.5. The text is read in slices of about ``size`` bytes."""
        data = (text or "").encode().lower()
        if not data.strip() or not self.weights.any():
            return 0.0
        count = len(self.biases[0])
        strongest = np.full((len(WIDTHS), count), -np.inf, np.float32)
        languages, parts = 0, None
        for words, last in word_slices(data, size):
            if len(self.known) > REMEMBERED_WORDS:
                del self.known
            new = self.known.of(words)
            languages = languages + new[:, count * sum(WIDTHS):].sum(axis=0)
            parts = new if parts is None else np.concatenate((parts[1 - max(WIDTHS):], new))
            column = 0
            for at, width in enumerate(WIDTHS):
                if len(parts) < width and last:
                    parts = np.concatenate((parts, np.zeros((width - len(parts), parts.shape[1]), np.float32)))
                if len(parts) >= width:
                    total = sum(parts[k:len(parts) - width + 1 + k, column + k * count:column + (k + 1) * count] for k in range(width))
                    strongest[at] = np.maximum(strongest[at], total.max(axis=0))
                column += width * count
        pooled = np.maximum(strongest + np.stack(self.biases), 0).ravel()
        return float(sigmoid(pooled @ self.weights + self.bias - self.thresholds[int(languages.argmax())]))


def word_slices(data: bytes, size: int) -> Iterator[tuple[list[bytes], bool]]:
    """The words of ``data`` in lists from about ``size`` bytes each, and whether the list is the last. No list is empty."""
    begin, held = 0, None
    while begin < len(data):
        space = SPACE.search(data, begin + size)
        end = space.start() if space else len(data)
        words = data[begin:end].split()
        if words:
            if held:
                yield held, False
            held = words
        begin = end
    if held:
        yield held, True


class EmbeddedWords(dict):
    """Row in ``responses`` of each word seen: what it adds to each place of each filter, then its log-likelihood by language."""

    def __init__(self, model: Classifier):
        super().__init__()
        self.model = model
        self.places = np.concatenate([place for f in model.filters for place in f], axis=1)
        self.responses = np.empty((4096, self.places.shape[1] + model.languages.shape[1]), np.float32)
        self.rows = 0
        self.new: list[list[int]] = []

    def __missing__(self, word: bytes) -> int:
        core = word.strip(EDGES) or word
        at = self.get(core)
        if at is None:
            at = self[core] = self.rows + len(self.new)
            self.new.append(hashes(core))
        self[word] = at
        return at

    def of(self, words: list[bytes]) -> np.ndarray:
        """Responses of each word of a text."""
        rows = np.fromiter(map(self.__getitem__, words), np.int32, len(words))
        if self.new:
            end = self.rows + len(self.new)
            while end > len(self.responses):
                self.responses = np.concatenate((self.responses, np.empty_like(self.responses)))
            parts = np.array(self.new)
            self.responses[self.rows:end, :self.places.shape[1]] = self.model.vectors[parts].reshape(len(parts), -1) @ self.places
            self.responses[self.rows:end, self.places.shape[1]:] = self.model.languages[parts[:, 0]]
            self.rows = end
            self.new.clear()
        return self.responses[rows]


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def convolve(x: np.ndarray, filters: list[np.ndarray], biases: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Largest rectified response of each filter along the words, and where it begins."""
    pooled, places = [], []
    for f, b in zip(filters, biases):
        width = f.shape[0]
        if len(x) < width:
            x = np.concatenate((x, np.zeros((width - len(x), x.shape[1]), np.float32)))
        response = x[:len(x) - width + 1] @ f[0]
        for k in range(1, width):
            response += x[k:len(x) - width + 1 + k] @ f[k]
        at = response.argmax(axis=0)
        places.append(at)
        pooled.append(np.maximum(response[at, np.arange(f.shape[2])] + b, 0))
    return np.concatenate(pooled), places


def train(texts: list[str], toxic: list[int], langs: list[str | None], dimensions: int = 4, filters: int = 6, epochs: int = 12, rate: float = 0.02) -> Classifier:
    """Fit the network, the language profiles and the thresholds on labelled texts."""
    y = np.array(toxic, np.float32)
    names = sorted({g or "" for g in langs}) or [""]
    lang = np.array([names.index(g or "") for g in langs], int)
    rows = [np.array([hashes(w) for w in (t or "").encode().lower().split()], np.int64).reshape(-1, len(PARTS)) for t in texts]
    rng = np.random.default_rng(5)

    counts = np.full((BUCKETS, len(names)), 0.05)
    for r, g in zip(rows, lang):
        np.add.at(counts[:, g], r[:, 0], 1 / max(1, len(r)))
    languages = np.log(counts / counts.sum(axis=0)).astype(np.float32)

    vectors = (rng.standard_normal((BUCKETS, dimensions)) * 0.05).astype(np.float32)
    shape = len(PARTS) * dimensions
    weights = [(rng.standard_normal((w, shape, filters)) * 0.2 / w).astype(np.float32) for w in WIDTHS]
    biases = [np.zeros(filters, np.float32) for _ in WIDTHS]
    out, bias = np.full(filters * len(WIDTHS), 0.5, np.float32), np.float32(-2)
    model = Classifier(vectors, weights, biases, out, float(bias), languages, np.zeros(len(names), np.float32))
    if not 0 < y.sum() < len(y):
        out[:] = 0
        return model

    half = rng.permutation(len(y)) % 2 == 0
    present = np.zeros((2, BUCKETS), np.float32)
    for r, label, first in zip(rows, y, half):
        if first:
            present[int(label), np.unique(r)] += 1
    totals = [max(1, ((y == k) & half).sum()) for k in (0, 1)]
    signs = np.log((present[1] + 1) / (totals[1] + 2)) - np.log((present[0] + 1) / (totals[0] + 2)) - np.log(totals[0] / totals[1])
    vectors[:, 0] = np.where(present.sum(axis=0) > 0, signs, 0) / 2
    for f in weights:
        f[:, ::dimensions, :] = np.abs(f[:, ::dimensions, :]) + 0.2

    learn = np.flatnonzero(~half)
    params = [*weights, *biases, out]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    bias_moments, step = [0.0, 0.0], 0
    balance = (1 - y[learn].mean()) / max(y[learn].mean(), 1e-6)
    for _ in range(epochs):
        rng.shuffle(learn)
        for begin in range(0, len(learn), 32):
            grads, bias_grad = [np.zeros_like(p) for p in params], 0.0
            batch = learn[begin:begin + 32]
            for i in batch:
                if not len(rows[i]):
                    continue
                x = vectors[rows[i]].reshape(len(rows[i]), shape)
                pooled, places = convolve(x, weights, biases)
                error = (sigmoid(pooled @ out + bias) - y[i]) * (balance if y[i] else 1) / len(batch)
                grads[-1] += error * pooled
                bias_grad += error
                back = error * out * (pooled > 0)
                for k, (width, at) in enumerate(zip(WIDTHS, places)):
                    own = back[k * filters:(k + 1) * filters]
                    grads[len(WIDTHS) + k] += own
                    for j in np.flatnonzero(own):
                        part = x[at[j]:at[j] + width]
                        grads[k][:len(part), :, j] += own[j] * part
                        np.subtract.at(vectors, rows[i][at[j]:at[j] + width], rate * own[j] * weights[k][:len(part), :, j].reshape(len(part), len(PARTS), dimensions))
            step += 1
            for p, g, (m, v) in zip(params, grads, moments):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
            bias_moments[0] += 0.1 * (bias_grad - bias_moments[0])
            bias_moments[1] += 0.001 * (bias_grad**2 - bias_moments[1])
            bias -= rate * (bias_moments[0] / (1 - 0.9**step)) / (np.sqrt(bias_moments[1] / (1 - 0.999**step)) + 1e-8)
    model.bias = float(bias)

    scores = np.array([convolve(vectors[r].reshape(len(r), shape), weights, biases)[0] @ out + bias if len(r) else -30 for r in rows])
    for g in range(len(names)):
        model.thresholds[g] = threshold(scores[(lang == g) & ~half], y[(lang == g) & ~half])
    return model


def threshold(scores: np.ndarray, toxic: np.ndarray, few: int = 8) -> float:
    """The cut with the fewest mistakes, in the middle between two scores; 0 with few examples of a label."""
    if min(toxic.sum(), (1 - toxic).sum()) < few:
        return 0.0
    order = np.argsort(scores)
    s, y = scores[order], toxic[order]
    mistakes = np.concatenate(([0], np.cumsum(y))) + np.concatenate(([0], np.cumsum(1 - y)))[-1] - np.concatenate(([0], np.cumsum(1 - y)))
    middle = np.concatenate(([s[0] - 1], (s[1:] + s[:-1]) / 2, [s[-1] + 1]))
    best = np.flatnonzero(mistakes == mistakes.min())
    return float(middle[best[len(best) // 2]])


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = 6000) -> Classifier:
    """Train on at most ``sample_rows`` labelled documents, which the driver receives as whole texts."""
    chosen = docs.select("doc_id", "text", "lang").join(F.broadcast(balanced_labels(labels, "toxic", sample_rows)), "doc_id")
    rows = sorted(chosen.collect(), key=lambda r: (r["doc_id"], r["text"] or ""))
    return train([r["text"] for r in rows], [r["toxic"] for r in rows], [r["lang"] for r in rows])


def toxicity(text: Column, model: Classifier) -> Column:
    """Score of each text, 0 to 1."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    def score(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.score(t.as_py()) for t in texts], pa.float64())

    return F.arrow_udf(score, "double")(text)

