"""Language identification with a small recurrent network that reads bytes in both directions.

A text is cut into windows of bytes. One gated recurrent unit reads each window forwards, another backwards;
together they give every position a probability for every language, and a document's probabilities are the
mean over all its positions. The network is trained in NumPy by backpropagation through time on slices of
labelled documents, a bounded number per language, and is small enough to travel with the tasks.

Defined results: NULL texts and texts without a letter are ``und`` with score 0, as is every text when no
document is labelled; a text of any length is read whole; repeated rows get equal results; an empty table gives
no rows. Only the text decides: other columns are never looked at.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

UNKNOWN = "und"

#: Bytes in a window, units in each direction, and windows read side by side.
WINDOW, UNITS, SIDE_BY_SIDE = 64, 8, 2048

#: Training: documents per language (about), bytes taken of each, passes, windows per step, and the step size.
SAMPLE_DOCS, SLICE_BYTES, PASSES, STEP_WINDOWS, STEP_SIZE, SEED = 400, 512, 6, 256, 0.02, 5

#: Byte 0 fills up windows. Its update gate stays open, so the state passes through unchanged.
KEEP = 30.0


def windows(text: bytes) -> np.ndarray:
    """The bytes of a text in rows of one window, the last filled up with zeros."""
    codes = np.zeros(-(-len(text) // WINDOW) * WINDOW, np.uint8)
    codes[:len(text)] = np.frombuffer(text, np.uint8)
    return codes.reshape(-1, WINDOW)


class Reader:
    """One gated recurrent unit: a column of gate inputs per byte, and the weights of its own state.

    Rows hold the update gate, the reset gate and the candidate; states have one column per window.
    """

    def __init__(self, rng: np.random.Generator, units: int):
        self.units = units
        self.inputs = rng.normal(0, 0.3, (3 * units, 256)).astype(np.float32)
        self.state = rng.normal(0, units ** -0.5, (3 * units, units)).astype(np.float32)
        self.inputs[:units, 0] = KEEP

    def read(self, codes: np.ndarray, steps: list | None = None) -> Iterator[np.ndarray]:
        """The state after each row of ``codes``; ``steps`` collects what learning needs."""
        n = self.units
        h = np.zeros((n, codes.shape[1]), np.float32)
        for row in codes:
            gates, own = np.take(self.inputs, row, axis=1), self.state @ h
            gates[:2 * n] += own[:2 * n]
            both = 0.5 * np.tanh(0.5 * gates[:2 * n]) + 0.5
            update, reset = both[:n], both[n:]
            new = np.tanh(gates[2 * n:] + reset * own[2 * n:])
            if steps is not None:
                steps.append((row, h, update, reset, new, own[2 * n:]))
            h = new + update * (h - new)
            yield h

    def gradients(self, steps: list, errors: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of ``inputs`` and ``state`` from the errors of the states, last step first."""
        inputs, state, back = np.zeros_like(self.inputs), np.zeros_like(self.state), 0
        for (row, h, update, reset, new, own), error in zip(reversed(steps), reversed(errors)):
            error = error + back
            candidate = error * (1 - update) * (1 - new * new)
            gates = np.concatenate([error * (h - new) * update * (1 - update), candidate * own * reset * (1 - reset), candidate])
            inputs += gates @ np.eye(256, dtype=np.float32)[row]
            gates[2 * self.units:] *= reset
            state += gates @ h.T
            back = error * update + self.state.T @ gates
        inputs[:, 0] = 0
        return inputs, state


class LanguageModel:
    """Two readers and a layer that turns their states into a probability for every language."""

    def __init__(self, languages: list[str], units: int = UNITS, seed: int = SEED):
        rng = np.random.default_rng(seed)
        self.languages, self.readers = languages, [Reader(rng, units), Reader(rng, units)]
        self.out = [np.zeros((len(languages), units), np.float32) for _ in self.readers]
        self.bias = np.zeros((len(languages), 1), np.float32)

    def positions(self, codes: np.ndarray, learning: list | None = None) -> np.ndarray:
        """Probabilities by position, language and window, for windows given as columns."""
        scores = np.tile(self.bias, (len(codes), 1, codes.shape[1]))
        for reader, out, way in zip(self.readers, self.out, (1, -1)):
            steps, states = [], []
            for at, h in zip(scores[::way], reader.read(codes[::way], None if learning is None else steps)):
                at += out @ h
                if learning is not None:
                    states.append(h)
            if learning is not None:
                learning.append((steps, states))
        np.exp(scores - scores.max(axis=1, keepdims=True), out=scores)
        return scores / scores.sum(axis=1, keepdims=True)

    def fit(self, codes: np.ndarray, labels: np.ndarray) -> LanguageModel:
        """Learn from windows (rows of ``codes``) and the number of each one's language."""
        rng = np.random.default_rng(SEED)
        weights = [w for reader in self.readers for w in (reader.inputs, reader.state)] + [*self.out, self.bias]
        means, squares, step = [0 * w for w in weights], [0 * w for w in weights], 0
        total = PASSES * -(-len(codes) // STEP_WINDOWS)
        for _ in range(PASSES):
            for chosen in np.array_split(rng.permutation(len(codes)), -(-len(codes) // STEP_WINDOWS)):
                step += 1
                size = STEP_SIZE * (1 - (step - 1) / total)
                for weight, gradient, mean, square in zip(weights, self.gradients(codes[chosen].T, labels[chosen]), means, squares):
                    mean += 0.1 * (gradient - mean)
                    square += 0.01 * (gradient * gradient - square)
                    weight -= size * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
        return self

    def gradients(self, codes: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Gradients of all weights for the mean loss over all positions."""
        learning: list = []
        errors = self.positions(codes, learning)
        errors[:, labels, np.arange(len(labels))] -= 1
        errors *= (codes != 0)[:, None] / np.count_nonzero(codes)
        errors = errors.astype(np.float32)
        found, outs = [], []
        for reader, out, way, (steps, states) in zip(self.readers, self.out, (1, -1), learning):
            own = errors[::way]
            outs.append(sum(e @ h.T for e, h in zip(own, states)))
            found += reader.gradients(steps, [out.T @ e for e in own])
        return [*found, *outs, errors.sum(axis=(0, 2))[:, None]]

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """For every text, the mean of its positions' probabilities; zeros for a text without any."""
        sums, seen = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        held: list[np.ndarray] = []
        owners: list[int] = []

        def read() -> None:
            codes = np.concatenate(held)
            owner = np.repeat(owners, [len(part) for part in held])
            for first in range(0, len(codes), SIDE_BY_SIDE):
                part = codes[first:first + SIDE_BY_SIDE]
                counted = part != 0
                np.add.at(sums, owner[first:first + SIDE_BY_SIDE], np.einsum("tlw,wt->wl", self.positions(part.T), counted))
                np.add.at(seen, owner[first:first + SIDE_BY_SIDE], counted.sum(axis=1))
            held.clear()
            owners.clear()

        for i, text in enumerate(texts):
            for first in range(0, len(text), SIDE_BY_SIDE * WINDOW):
                held.append(windows(text[first:first + SIDE_BY_SIDE * WINDOW]))
                owners.append(i)
                if sum(map(len, held)) >= SIDE_BY_SIDE:
                    read()
        if held:
            read()
        return sums / np.maximum(seen, 1)[:, None]


def labelled_slices(docs: DataFrame, per_language: int = SAMPLE_DOCS) -> pd.DataFrame:
    """(lang, slice) for about ``per_language`` documents of each language, at most ``SLICE_BYTES`` of each.

    Rows are chosen by a hash under a threshold set from the language's number of documents, so every task
    sends only its share.
    """
    known = docs.filter("lang IS NOT NULL AND text IS NOT NULL")
    counts = {row["lang"]: row["count"] for row in known.groupBy("lang").count().collect()}
    if not counts:
        return pd.DataFrame({"lang": [], "slice": []})
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, per_language / n)])
    order, text = F.xxhash64(F.lit(SEED), "doc_id"), F.col("text").cast("binary")
    start = F.pmod(order, F.greatest(F.octet_length("text") - SLICE_BYTES, F.lit(0)) + 1) + 1
    chosen = known.filter(F.pmod(order, F.lit(1 << 20)) < F.lit(1 << 20) * F.try_element_at(share, F.col("lang")))
    rows = chosen.select("lang", order.alias("order"), F.substring(text, start.cast("int"), F.lit(SLICE_BYTES)).alias("slice"))
    return rows.toPandas().sort_values(["order", "lang", "slice"], ignore_index=True)[["lang", "slice"]]


def train(docs: DataFrame) -> LanguageModel | None:
    """A model of the languages in ``docs`` (doc_id, text, lang); None if no document is labelled."""
    rows = labelled_slices(docs)
    rows = rows[rows["slice"].map(len) > 0]
    if rows.empty:
        return None
    languages = sorted(rows["lang"].unique())
    codes = [windows(bytes(text)) for text in rows["slice"]]
    labels = np.repeat(np.searchsorted(languages, rows["lang"]), [len(part) for part in codes])
    return LanguageModel(languages).fit(np.concatenate(codes), labels)


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``docs`` with a struct column ``language``: ``lang_pred`` and its ``score`` between 0 and 1."""
    unknown = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    if model is None:
        return docs.withColumn("language", unknown)

    @F.pandas_udf("lang_pred string, score double")
    def guess(texts: pd.Series) -> pd.DataFrame:
        found = model.probabilities([text or b"" for text in texts])
        return pd.DataFrame({"lang_pred": np.array(model.languages, object)[found.argmax(axis=1)], "score": found.max(axis=1)})

    readable = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.withColumn("language", F.when(readable, guess(F.when(readable, F.col("text").cast("binary")))).otherwise(unknown))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document; two thirds of the documents teach the model, the others are ``held_out``."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    found = identify(docs.select("doc_id", "text"), train(docs.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "language.lang_pred", "language.score")
