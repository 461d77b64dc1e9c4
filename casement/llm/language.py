"""Language identification with a small byte convolutional network.

The network reads fixed-length windows of UTF-8 bytes: filters of several widths
slide over a window, each keeps its largest response, and a softmax layer turns
those into language probabilities.  It is trained in NumPy on a bounded sample of
labelled texts and applied to every window of a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from casement.llm.words import text_blocks

UNDETERMINED = "und"
WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
#: Where a filter can begin in a window; two zero bytes follow it, so every width fits.
POSITIONS = WINDOW - 1
_BATCH = 64

#: ASCII capitals read as small letters, all digits as one; zero pads a window.
_READ_AS = np.arange(256, dtype=np.uint8)
_READ_AS[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
_READ_AS[ord("0") : ord("9") + 1] = ord("0")
_ASCII_LETTER = np.zeros(256, dtype=bool)
_ASCII_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True


@dataclass
class LanguageModel:
    """Weights of a trained network; ``filters[k]`` has shape (width, byte value, filter)."""

    languages: list[str]
    filters: list[np.ndarray]
    bias: np.ndarray
    dense: np.ndarray
    dense_bias: np.ndarray
    seen: np.ndarray

    @cached_property
    def pair_tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The filters' responses to two neighbouring bytes at once.

        Returns the class of each byte value (bytes unseen in training share one),
        the responses to a window's first two bytes for all widths, and to the next
        two for widths 3 and 4.
        """
        known = np.flatnonzero(self.seen)
        number = np.zeros(256, dtype=np.int32)
        number[known] = np.arange(1, len(known) + 1)
        padded = [np.concatenate((np.zeros((len(t), 1, FILTERS), np.float32), t[:, known]), axis=1) for t in self.filters]
        two, three, four = padded
        pair = lambda x, y: (x[:, None] + y[None, :]).reshape(-1, FILTERS)
        ahead = np.concatenate([pair(t[0], t[1]) for t in padded], axis=1)
        behind = np.concatenate((pair(three[2], np.zeros_like(three[2])), pair(four[2], four[3])), axis=1)
        return number, ahead, behind

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Language probabilities of windows, which have two zero bytes at their end."""
        number, ahead, behind = self.pair_tables
        known = number[windows]
        pairs = known[:, :-1] * (int(number.max()) + 1) + known[:, 1:]
        out = ahead.take(pairs[:, :POSITIONS], axis=0)
        out[:, :, FILTERS:] += behind.take(pairs[:, 2 : 2 + POSITIONS], axis=0)
        return _softmax(np.maximum(out.max(axis=1) + self.bias.ravel(), 0) @ self.dense + self.dense_bias)

    def identify(self, column: pa.Array) -> pa.Array:
        """``lang_pred`` and ``score`` of each text: the language with the highest mean
        probability over all windows, weighted by their bytes."""
        chosen, scores = [], []
        for block in text_blocks(column, WINDOW * 4096):
            lengths = np.diff(block.bounds)
            count = -(-lengths // WINDOW)
            row = np.repeat(np.arange(block.rows), count)
            begin = block.bounds[row] + (np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)) * WINDOW
            used = np.minimum(block.bounds[row + 1] - begin, WINDOW)
            total = np.zeros((block.rows, len(self.languages)))
            for a in range(0, len(row), _BATCH):
                part = slice(a, a + _BATCH)
                places = begin[part, None] + np.arange(WINDOW + 2)
                windows = _READ_AS[block.data[np.minimum(places, len(block.data) - 1)]]
                windows[np.arange(WINDOW + 2) >= used[part, None]] = 0
                np.add.at(total, row[part], self.probabilities(windows) * used[part, None])
            best = total.argmax(axis=1)
            score = total[np.arange(block.rows), best] / np.maximum(lengths, 1)
            letters = np.concatenate(([0], np.cumsum(_ASCII_LETTER[block.data])))
            lettered = letters[block.bounds[1:]] > letters[block.bounds[:-1]]
            for k in np.flatnonzero(~lettered):
                text = block.data[block.bounds[k] : block.bounds[k + 1]].tobytes().decode("utf-8", "ignore")
                lettered[k] = any(map(str.isalpha, text))
            chosen += [self.languages[b] if ok else UNDETERMINED for b, ok in zip(best, lettered)]
            scores.append(np.where(lettered, np.clip(score, 0, 1), 0.0))
        scores = np.concatenate(scores) if scores else np.zeros(0)
        return pa.StructArray.from_arrays([pa.array(chosen, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])


def _softmax(z: np.ndarray) -> np.ndarray:
    z = np.exp(z - z.max(axis=1, keepdims=True))
    return z / z.sum(axis=1, keepdims=True)


def _pooled(model: LanguageModel, windows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Largest response of each filter in each window, and where it was."""
    best, where = [], []
    for table, bias in zip(model.filters, model.bias):
        out = sum(table[i][windows[:, i : i + POSITIONS]] for i in range(len(table)))
        at = out.argmax(axis=1)
        best.append(np.take_along_axis(out, at[:, None], 1)[:, 0] + bias)
        where.append(at)
    return np.maximum(np.concatenate(best, axis=1), 0), where


def fit_windows(texts: list[bytes], labels: list[str], steps: int = 500, batch: int = 128, seed: int = 11) -> LanguageModel:
    """Train a network on byte windows; every batch has about as many of each language.

    Half of the examples are cut short at random, so short texts are learned too.
    """
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    target = np.searchsorted(languages, labels)
    data = np.zeros((len(texts), WINDOW + 2), dtype=np.uint8)
    for i, t in enumerate(texts):
        t = t[:WINDOW]
        data[i, : len(t)] = _READ_AS[np.frombuffer(t, dtype=np.uint8)]
    size = np.minimum([len(t) for t in texts], WINDOW)
    by_language = [np.flatnonzero(target == k) for k in range(len(languages))]
    normal = lambda *shape: (rng.standard_normal(shape) * 0.1).astype(np.float32)
    model = LanguageModel(
        languages, [normal(w, 256, FILTERS) for w in WIDTHS], np.zeros((len(WIDTHS), FILTERS), np.float32),
        normal(len(WIDTHS) * FILTERS, len(languages)), np.zeros(len(languages), np.float32),
        np.bincount(data.ravel(), minlength=256) > 0,
    )
    weights = [*model.filters, model.bias, model.dense, model.dense_bias]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        picks = np.array([rng.choice(by_language[k]) for k in np.arange(batch) % len(languages)])
        windows, lengths = data[picks].copy(), size[picks]
        short = rng.random(batch) < 0.5
        kept = np.where(short, np.minimum(rng.integers(8, WINDOW, batch), lengths), lengths)
        windows[np.arange(WINDOW + 2) >= kept[:, None]] = 0
        pooled, where = _pooled(model, windows)
        error = _softmax(pooled @ model.dense + model.dense_bias)
        error[np.arange(batch), target[picks]] -= 1
        error /= batch
        back = (error @ model.dense.T) * (pooled > 0)
        slopes = []
        for k, table in enumerate(model.filters):
            slope, part = np.zeros_like(table), back[:, k * FILTERS : (k + 1) * FILTERS]
            for i in range(len(table)):
                seen = windows[np.arange(batch)[:, None], where[k] + i]
                np.add.at(slope[i], (seen, np.arange(FILTERS)[None, :]), part)
            slopes.append(slope)
        slopes += [back.reshape(batch, len(WIDTHS), FILTERS).sum(axis=0), pooled.T @ error, error.sum(axis=0)]
        rate = 0.01 * min(1, 2 * (1 - step / (steps + 1)))
        for w, g, m, v in zip(weights, slopes, first, second):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= (rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return model


def train_language_model(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", rows_per_language: int = 1500) -> LanguageModel | None:
    """Train on about ``rows_per_language`` texts of each language, one random window from each.

    The sample is the only part of the input that reaches the driver; its rows are
    chosen by a hash, so a rerun picks the same.  Equal texts of a language count once.  Rows without text or language
    are ignored.  Returns None if no labelled row is left.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("lang is not null and length(text) > 0")
    counts = {r["lang"]: r["n"] for r in rows.select("lang", F.xxhash64("text")).distinct().groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not counts:
        return None
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_000))
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, int(min(1.0, rows_per_language / n) * 1_000_000))])
    start = F.pmod(F.xxhash64("text", F.lit(1)), F.greatest(F.length("text") - WINDOW // 2, F.lit(1))) + 1
    sample = rows.where(draw < share[F.col("lang")]).select("lang", F.xxhash64("text"), F.expr("text").substr(start.cast("int"), F.lit(WINDOW)).alias("part")).distinct()
    sample = sorted((r["lang"], r["part"].encode()) for r in sample.collect())
    return fit_windows([t for _, t in sample], [k for k, _ in sample]) if sample else None


def language_of(model: LanguageModel | None, text: Column) -> Column:
    """A struct of ``lang_pred`` and ``score`` for each whole text.

    A null, empty or letterless text is ``und`` with score 0, and so is every text
    if there is no model.  Of equally likely languages the first by name wins.
    """
    kind = "struct<lang_pred: string, score: double>"
    if model is None:
        return F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")).cast(kind)

    @arrow_udf(kind)
    def identify(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield model.identify(column)

    return identify(text)
