"""Language identification with a small convolutional network over bytes.

Texts are cut into windows of ``WINDOW`` bytes. Filters of several widths slide over each window,
the strongest response of each filter is kept, and a softmax layer turns these into language
probabilities; a text's probabilities are the mean over all of its windows. The network is
trained with numpy on all windows of a bounded number of labelled texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.llm.sampling import candidates, hashed
from panelkit.schema import table_path

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
# Labelled texts per language that training reads at most.
TRAINING_TEXTS = 600
EPOCHS = 12
BATCH = 64
LEARNING_RATE = 0.01
# Windows scored at once.
SCORED_WINDOWS = 1024
UNDETERMINED = "und"


@dataclass
class ByteNetwork:
    """``filters[w]`` has shape (w, 256, FILTERS): the response to a byte at each place."""

    languages: list[str]
    filters: dict[int, np.ndarray]
    weights: np.ndarray
    bias: np.ndarray

    def pooled(self, windows: np.ndarray) -> tuple[np.ndarray, dict[int, np.ndarray]]:
        """Strongest response of each filter in each window, at least 0, and where it was."""
        strongest, where = [], {}
        for width, table in self.filters.items():
            places = windows.shape[1] - width + 1
            response = table[0][windows[:, :places]]
            for k in range(1, width):
                response += table[k][windows[:, k:k + places]]
            where[width] = response.argmax(axis=1)
            strongest.append(np.take_along_axis(response, where[width][:, None], axis=1)[:, 0])
        return np.maximum(np.concatenate(strongest, axis=1), 0), where

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        z = pooled @ self.weights + self.bias
        z = np.exp(z - z.max(axis=1, keepdims=True))
        return z / z.sum(axis=1, keepdims=True)

    def pair_tables(self) -> dict[int, list[np.ndarray]]:
        """For each width, tables of the joint response to two neighbouring bytes (or one)."""
        return {
            width: [
                (table[k][:, None] + table[k + 1][None]).reshape(65536, -1) if k + 1 < width else table[k]
                for k in range(0, width, 2)
            ]
            for width, table in self.filters.items()
        }


def train(texts: list[bytes], labels: list[str], seed: int = 0) -> ByteNetwork:
    """Fit the network by stochastic gradient descent with Adagrad steps."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    x, counts = as_windows(texts)
    y = np.repeat(np.searchsorted(languages, labels), counts)
    filters = {w: rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS}
    weights = rng.normal(0, 0.3, (len(WIDTHS) * FILTERS, len(languages))).astype(np.float32)
    net = ByteNetwork(languages, filters, weights, np.zeros(len(languages), np.float32))
    seen = {id(p): np.full_like(p, 1e-6) for p in (*filters.values(), weights, net.bias)}

    def step(p: np.ndarray, gradient: np.ndarray) -> None:
        seen[id(p)] += gradient**2
        p -= LEARNING_RATE * 5 * gradient / np.sqrt(seen[id(p)])

    for _ in range(EPOCHS):
        order = rng.permutation(len(x))
        for i in range(0, len(x), BATCH):
            rows = order[i:i + BATCH]
            pooled, where = net.pooled(x[rows])
            error = net.probabilities(pooled)
            error[np.arange(len(rows)), y[rows]] -= 1
            error /= len(rows)
            back = (error @ net.weights.T) * (pooled > 0)
            step(net.weights, pooled.T @ error)
            step(net.bias, error.sum(axis=0))
            for n, width in enumerate(WIDTHS):
                part = back[:, n * FILTERS:(n + 1) * FILTERS]
                gradient = np.zeros_like(net.filters[width])
                for k in range(width):
                    seen_byte = np.take_along_axis(x[rows], where[width] + k, axis=1)
                    np.add.at(gradient[k], (seen_byte, np.arange(FILTERS)[None]), part)
                step(net.filters[width], gradient)
    return net


def as_windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All windows of all texts, the last of each filled up with zeros, and the windows per text."""
    counts = np.array([max(1, -(-len(t) // WINDOW)) for t in texts], dtype=np.int64)
    padded = b"".join(t.ljust(n * WINDOW, b"\0") for t, n in zip(texts, counts.tolist()))
    return np.frombuffer(padded, np.uint8).reshape(-1, WINDOW), counts


def _score_windows(net: ByteNetwork, tables: dict[int, list[np.ndarray]], windows: np.ndarray) -> np.ndarray:
    pairs = windows[:, :-1].astype(np.intp) * 256 + windows[:, 1:]
    pooled = []
    for width, parts in tables.items():
        places = WINDOW - width + 1
        response = None
        for k, table in enumerate(parts):
            index = pairs if len(table) == 65536 else windows
            got = table.take(index[:, 2 * k:2 * k + places], axis=0)
            response = got if response is None else np.add(response, got, out=response)
        pooled.append(response.max(axis=1))
    return net.probabilities(np.maximum(np.concatenate(pooled, axis=1), 0))


def language(text: Column, net: ByteNetwork | None) -> Column:
    """A struct ``lang_pred, score`` for each whole text.

    A null text or one without any letter is ``und`` with score 0, as is every text if there is
    no network because nothing was labelled. Equal probabilities go to the first language by name.
    """
    none = F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    if net is None:
        return none

    @F.arrow_udf("lang_pred string, score double")
    def guessed(texts: pa.Array) -> pa.Array:
        tables = net.pair_tables()
        names, scores = [], []
        for start in range(0, len(texts), 256):
            data = [(t or "").encode() for t in texts[start:start + 256].to_pylist()]
            windows, counts = as_windows(data)
            chunks = range(0, len(windows), SCORED_WINDOWS)
            found = np.concatenate([_score_windows(net, tables, windows[i:i + SCORED_WINDOWS]) for i in chunks])
            mean = np.add.reduceat(found, np.cumsum(counts) - counts) / counts[:, None]
            best = mean.argmax(axis=1)
            names += [net.languages[b] for b in best]
            scores += np.clip(mean[np.arange(len(best)), best], 0, 1).tolist()
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    return F.when(text.rlike(r"\p{L}"), guessed(text)).otherwise(none)


def fit(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> ByteNetwork | None:
    """Train on up to ``TRAINING_TEXTS`` whole texts of each language, chosen by a hash of the id.

    Rows without an id or a label, or without a letter in their text, teach nothing; None if none is left.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    rows = candidates(rows.where("lang IS NOT NULL"), "id", TRAINING_TEXTS, "lang").where(F.col("text").rlike(r"\p{L}"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(hashed("id"), "text"))
    rows = rows.withColumn("rank", rank).where(F.col("rank") <= TRAINING_TEXTS).orderBy("lang", "rank").collect()
    return train([r["text"].encode() for r in rows], [r["lang"] for r in rows]) if rows else None


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from two thirds of them; the rest is held out."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    net = fit(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language(F.col("text"), net).alias("found")).select(
        "doc_id", "held_out", "found.lang_pred", "found.score"
    )
