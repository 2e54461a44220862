"""Language identification by a recurrent network over bytes.

A bidirectional gated recurrent network reads a text's UTF-8 bytes and labels
every position; a document's probabilities are the mean over its positions.
Texts are read in windows, which lets many positions advance side by side: each
window starts from a state of zeros. The network is trained in numpy
by backpropagation through time, on windows cut from a bounded sample.

Results: a null text, or one without any letter, is ``und`` with score 0.
Without a row that names its language every text is.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickscope.llm.labelled import sample_per_label

# Documents per language that windows are cut from for training.
TRAINING_ROWS_PER_LABEL = 1_000
# Windows cut from each of them, for texts that are long enough.
WINDOWS_PER_TEXT = 4
# Bytes a window holds, and units of either direction's state.
WINDOW = 64
UNITS = 8
# Training: windows a step, passes over the sample, step size.
BATCH = 256
PASSES = 6
STEP_SIZE = 0.02
# Windows labelled side by side, which bounds memory.
SIDE_BY_SIDE = 8192
UNKNOWN = "und"


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


@dataclass
class Direction:
    """One direction's weights: update gate, reset gate and candidate, side by side."""

    bytes_in: np.ndarray  # (256, 3 * units), biases included
    gates: np.ndarray  # (units, 2 * units)
    candidate: np.ndarray  # (units, units)

    def read(self, data: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list]:
        """States after each byte, (length, windows, units), of data (length, windows)."""
        units = len(self.candidate)
        state = np.zeros((data.shape[1], units), np.float32)
        states, trail = np.empty((len(data), *state.shape), np.float32), []
        for t, column in enumerate(data):
            given = self.bytes_in[column]
            both = _sigmoid(given[:, : 2 * units] + state @ self.gates)
            update, reset = both[:, :units], both[:, units:]
            new = np.tanh(given[:, 2 * units :] + (reset * state) @ self.candidate)
            if keep:
                trail.append((state, update, reset, new))
            state = states[t] = state + update * (new - state)
        return states, trail

    def backward(self, data: np.ndarray, trail: list, slopes: np.ndarray) -> list[np.ndarray]:
        """Gradients of the weights, from those of the states."""
        grads = [np.zeros_like(w) for w in (self.bytes_in, self.gates, self.candidate)]
        later = np.zeros_like(slopes[0])
        for t in range(len(data) - 1, -1, -1):
            state, update, reset, new = trail[t]
            d = slopes[t] + later
            d_new = d * update * (1 - new * new)
            d_mixed = d_new @ self.candidate.T
            d_both = np.hstack([d * (new - state) * update * (1 - update), d_mixed * state * reset * (1 - reset)])
            later = d * (1 - update) + d_mixed * reset + d_both @ self.gates.T
            np.add.at(grads[0], data[t], np.hstack([d_both, d_new]))
            grads[1] += state.T @ d_both
            grads[2] += (reset * state).T @ d_new
        return grads


@dataclass
class LanguageModel:
    """Both directions, the output layer and the languages in its order."""

    forth: Direction
    back: Direction
    out: np.ndarray  # (2 * units + 1, languages)
    languages: list[str]

    def label(self, data: np.ndarray) -> np.ndarray:
        """Probabilities at every position, (length, windows, languages)."""
        forth, back = self.forth.read(data)[0], self.back.read(data[::-1])[0][::-1]
        units = forth.shape[2]
        scores = forth @ self.out[:units] + back @ self.out[units:-1] + self.out[-1]
        np.exp(scores - scores.max(2, keepdims=True), out=scores)
        return scores / scores.sum(2, keepdims=True)

    def pool(self, texts: list[str]) -> np.ndarray:
        """Mean probabilities over all bytes of each text; texts must not be empty."""
        raw = [t.encode() for t in texts]
        windows = np.array([-(-len(r) // WINDOW) for r in raw])
        data = np.frombuffer(b"".join(r.ljust(n * WINDOW, b" ") for r, n in zip(raw, windows, strict=True)), np.uint8)
        data = data.reshape(-1, WINDOW)
        left = np.concatenate([np.minimum(len(r) - WINDOW * np.arange(n), WINDOW) for r, n in zip(raw, windows, strict=True)])
        sums = np.empty((len(data), len(self.languages)))
        for k in range(0, len(data), SIDE_BY_SIDE):
            part = slice(k, k + SIDE_BY_SIDE)
            given = np.arange(WINDOW)[:, None] < left[part]
            sums[part] = np.einsum("twl,tw->wl", self.label(data[part].T), given.astype(np.float32))
        first = np.cumsum(windows) - windows
        return np.add.reduceat(sums, first) / np.array([len(r) for r in raw])[:, None]


def train(windows: np.ndarray, labels: np.ndarray, languages: list[str], seed: int = 3) -> LanguageModel:
    """Fit the network to windows (n, WINDOW) of bytes; every position has its window's label."""
    random = np.random.default_rng(seed)

    def start(*shape: int, scale: float) -> np.ndarray:
        return random.normal(0, scale, shape).astype(np.float32)

    forth, back = (Direction(start(256, 3 * UNITS, scale=0.3), start(UNITS, 2 * UNITS, scale=0.3), start(UNITS, UNITS, scale=0.3)) for _ in range(2))
    model = LanguageModel(forth, back, start(2 * UNITS + 1, len(languages), scale=0.3), languages)
    weights = [forth.bytes_in, forth.gates, forth.candidate, back.bytes_in, back.gates, back.candidate, model.out]
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    steps, total = 0, PASSES * -(-len(windows) // BATCH)
    for _ in range(PASSES):
        order = random.permutation(len(windows))
        for k in range(0, len(order), BATCH):
            chosen = order[k : k + BATCH]
            data = np.ascontiguousarray(windows[chosen].T)
            a, trail_a = forth.read(data, keep=True)
            b, trail_b = back.read(data[::-1], keep=True)
            seen = np.concatenate([a, b[::-1], np.ones((*a.shape[:2], 1), np.float32)], axis=2)
            scores = seen @ model.out
            scores = np.exp(scores - scores.max(2, keepdims=True))
            slope = scores / scores.sum(2, keepdims=True)
            slope[:, np.arange(len(chosen)), labels[chosen]] -= 1
            slope /= slope.shape[0] * slope.shape[1]
            back_in = slope @ model.out[:-1].T
            grads = [
                *forth.backward(data, trail_a, back_in[:, :, :UNITS]),
                *back.backward(data[::-1], trail_b, back_in[::-1, :, UNITS:]),
                np.tensordot(seen, slope, ([0, 1], [0, 1])),
            ]
            steps += 1
            size = STEP_SIZE * min(1.0, 2 * (1 - steps / (total + 1)))
            for w, g, m, s in zip(weights, grads, mean, square, strict=True):  # Adam
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                w -= size * (m / (1 - 0.9**steps)) / (np.sqrt(s / (1 - 0.999**steps)) + 1e-6)
    return model


def fit_language(documents: DataFrame, per_label: int = TRAINING_ROWS_PER_LABEL) -> LanguageModel | None:
    """Train on the texts and lang of about ``per_label`` documents of each language.

    Windows are cut at places all over a drawn document's whole text, given by
    its id. A text has as many as fill it, but not more than ``WINDOWS_PER_TEXT``,
    so that none counts more than others and the sample's size is bounded.
    """
    rows = sample_per_label(documents.where("length(trim(text)) > 0").select("doc_id", "text", "lang"), "lang", "doc_id", per_label)
    length, last = F.length("text"), F.least(F.ceil(F.length("text") / WINDOW), F.lit(WINDOWS_PER_TEXT)) - 1
    at = F.pmod(F.xxhash64("doc_id", "n"), F.greatest(length - WINDOW + 1, F.lit(1))) + 1
    cut = rows.withColumn("n", F.explode(F.sequence(F.lit(0), last.cast("int"))))
    sample = cut.select("lang", F.substring("text", at.cast("int"), F.lit(WINDOW)).alias("text")).toPandas()
    if not len(sample):
        return None
    languages = sorted(sample["lang"].unique())
    windows = b"".join(text.encode()[:WINDOW].ljust(WINDOW, b" ") for text in sample["text"])
    labels = np.searchsorted(languages, sample["lang"])
    return train(np.frombuffer(windows, np.uint8).reshape(-1, WINDOW), labels, languages)


def language_of(text: Column, model: LanguageModel | None) -> Column:
    """A column of struct(lang, score): the likeliest language and its probability."""

    @F.pandas_udf("lang string, score double")
    def run(texts: pd.Series) -> pd.DataFrame:
        lang, score = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        known = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))] if model else []
        group, size = [], 0
        for i in known:
            group.append(i)
            size += len(texts.iat[i])
            if size > SIDE_BY_SIDE * WINDOW or i == known[-1]:
                pooled = model.pool([texts.iat[j] for j in group])
                lang[group] = np.array(model.languages, object)[pooled.argmax(1)]
                score[group] = np.clip(pooled.max(1), 0, 1)
                group, size = [], 0
        return pd.DataFrame({"lang": lang, "score": score})

    return run(text)
