"""Document quality from a factorisation machine over hashed words, text structure and metadata.

Every pair of features interacts through the product of two short vectors. Summed over a
document, these products equal half of (the square of the sum minus the sum of the squares), so
scoring takes time in proportion to the features and not to their pairs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.sampling import hashed, lowest_hashes
from panelkit.llm.word_hashes import IS_SPACE, chunks, hashed_words
from panelkit.schema import table_path

WORD_BITS = 15
BINS = 16
RANK = 6
THRESHOLD = 0.3
# Labelled documents that training reads at most.
TRAINING_DOCUMENTS = 6000
EPOCHS = 12
LEARNING_RATE = 0.05
PENALTY = 2e-4

CODE = np.arange(256)
IS_UPPER = (CODE >= 0x41) & (CODE <= 0x5A)
IS_DIGIT = (CODE >= 0x30) & (CODE <= 0x39)
IS_STOP = np.isin(CODE, list(b".,;:'\"-"))
IS_SYMBOL = (CODE > 0x20) & (CODE < 0x7F) & ~IS_UPPER & ~IS_DIGIT & ~IS_STOP & ~((CODE >= 0x61) & (CODE <= 0x7A))
IS_BREAK = CODE == 0x0A
STATISTICS = 9
FEATURES = (1 << WORD_BITS) + (STATISTICS + 1) * BINS

FEATURE_TYPE = pa.struct([("index", pa.list_(pa.int32())), ("value", pa.list_(pa.float32()))])


def _binned(share: np.ndarray) -> np.ndarray:
    """Bin of a share from 0 to 1, finer near 0."""
    return np.minimum(np.sqrt(np.clip(share, 0, 1)) * BINS, BINS - 1).astype(np.int64)


def features(texts: list[bytes], declared: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``index, value, text``: the sparse features of a chunk of texts, sorted by text.

    Words weigh by the root of their count, scaled to unit length per text. Each structure
    statistic, and the ``declared`` length that came with the document, sets one bin.
    """
    data, starts, ends, hashes, first = hashed_words(texts)
    n = len(texts)
    words = np.diff(first)
    owner = np.repeat(np.arange(n), words)
    key, count = np.unique(owner << WORD_BITS | (hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64), return_counts=True)
    text, index, value = key >> WORD_BITS, key & ((1 << WORD_BITS) - 1), np.sqrt(count)
    # Squares of the values sum to the text's word count.
    value = value / np.sqrt(np.maximum(words, 1))[text]

    size = np.array([len(t) + 1 for t in texts])
    begin = np.cumsum(size) - size
    share = lambda table: np.add.reduceat(table[data].astype(np.int64), begin) / size
    some = np.maximum(words, 1)
    log_bin = lambda x: np.minimum(np.log2(np.maximum(x, 0) + 1), BINS - 1).astype(np.int64)
    statistics = [
        log_bin(size - 1),
        log_bin(words),
        np.minimum((size / some).astype(np.int64), BINS - 1),
        _binned(np.bincount(text, minlength=n) / some),
        *(_binned(share(t)) for t in (IS_UPPER, IS_DIGIT, IS_STOP, IS_SYMBOL, IS_BREAK)),
        log_bin(declared),
    ]
    offset = (1 << WORD_BITS) + np.arange(len(statistics)) * BINS
    index = np.concatenate([index, (np.stack(statistics, axis=1) + offset).ravel()])
    value = np.concatenate([value, np.full(n * len(statistics), 1 / np.sqrt(len(statistics)))])
    text = np.concatenate([text, np.repeat(np.arange(n), len(statistics))])
    order = np.argsort(text, kind="stable")
    return index[order], value[order].astype(np.float32), text[order]


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def margin(self, index: np.ndarray, value: np.ndarray, begin: np.ndarray) -> np.ndarray:
        """Log odds of documents whose features start at ``begin``; none may be without features."""
        scaled = self.factors[index] * value[:, None]
        pairs = np.add.reduceat(scaled, begin) ** 2 - np.add.reduceat(scaled**2, begin)
        return self.bias + np.add.reduceat(self.weights[index] * value, begin) + pairs.sum(axis=1) / 2


def train(documents: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, seed: int = 0) -> FactorisationMachine:
    """Logistic regression on the machine's output, one document at a time with Adagrad steps."""
    rng = np.random.default_rng(seed)
    rate = np.clip(labels.mean(), 0.01, 0.99)
    model = FactorisationMachine(float(np.log(rate / (1 - rate))), np.zeros(FEATURES, np.float32), rng.normal(0, 0.05, (FEATURES, RANK)).astype(np.float32))
    seen_weights, seen_factors = np.full(FEATURES, 1e-2, np.float32), np.full((FEATURES, RANK), 1e-2, np.float32)
    for _ in range(EPOCHS):
        for row in rng.permutation(len(documents)):
            index, value = documents[row]
            factors, weights = model.factors[index], model.weights[index]
            scaled = factors * value[:, None]
            total = scaled.sum(axis=0)
            margin = model.bias + weights @ value + (total @ total - (scaled**2).sum()) / 2
            error = 1 / (1 + np.exp(-margin)) - labels[row]
            slope = error * value + PENALTY * weights
            seen_weights[index] += slope**2
            model.weights[index] = weights - LEARNING_RATE * slope / np.sqrt(seen_weights[index])
            slope = error * value[:, None] * (total - scaled) + PENALTY * factors
            seen_factors[index] += slope**2
            model.factors[index] = factors - LEARNING_RATE * slope / np.sqrt(seen_factors[index])
    return model


def _feature_column(text: Column, declared: Column) -> Column:
    @F.arrow_udf("index array<int>, value array<float>")
    def extracted(texts: pa.Array, lengths: pa.Array) -> pa.Array:
        rows, at = [], 0
        lengths = lengths.fill_null(0).to_numpy(zero_copy_only=False)
        for chunk in chunks(t.as_py() for t in texts):
            index, value, owner = features(chunk, lengths[at:at + len(chunk)])
            cuts = np.searchsorted(owner, np.arange(1, len(chunk)))
            rows += [{"index": i, "value": v} for i, v in zip(np.split(index, cuts), np.split(value, cuts))]
            at += len(chunk)
        return pa.array(rows, FEATURE_TYPE)

    return extracted(text, declared.cast("long"))


def fit(labelled: DataFrame, text_col: str = "text", length_col: str = "n_chars", label_col: str = "quality", id_col: str = "doc_id") -> FactorisationMachine | None:
    """Train on up to ``TRAINING_DOCUMENTS`` labelled documents, chosen by a hash of the id.

    Rows without an id or a label teach nothing; None if there are no others.
    """
    rows = lowest_hashes(labelled.where(F.col(label_col).isNotNull()), id_col, TRAINING_DOCUMENTS)
    return _trained(rows, text_col, length_col, label_col)


def _trained(rows: DataFrame, text_col: str, length_col: str, label_col: str) -> FactorisationMachine | None:
    rows = rows.select(_feature_column(F.col(text_col), F.col(length_col)).alias("x"), F.col(label_col).alias("y")).collect()
    documents = [(np.array(r.x["index"]), np.array(r.x["value"], np.float32)) for r in rows]
    return train(documents, np.array([r.y for r in rows], np.float64)) if rows else None


def quality_score(model: FactorisationMachine | None, text: Column, declared: Column) -> Column:
    """Probability from 0 to 1 that a whole text is of good quality.

    ``declared`` is the length stored with the document; null counts as 0. Null and empty texts
    are scored by their structure alone. Without a model every score is 1: nothing is known to be bad.
    """
    if model is None:
        return F.lit(1.0)

    @F.arrow_udf("double")
    def scored(texts: pa.Array, lengths: pa.Array) -> pa.Array:
        found, at = [], 0
        lengths = lengths.fill_null(0).to_numpy(zero_copy_only=False)
        for chunk in chunks(t.as_py() for t in texts):
            index, value, owner = features(chunk, lengths[at:at + len(chunk)])
            found.append(model.margin(index, value, np.searchsorted(owner, np.arange(len(chunk)))))
            at += len(chunk)
        margin = np.clip(np.concatenate(found), -500, 500) if found else np.zeros(0)
        return pa.array(1 / (1 + np.exp(-margin.astype(np.float64))), pa.float64())

    return scored(text, declared.cast("long"))


def is_held_out() -> Column:
    """A fifth of the documents, by their id, from which no label is learnt."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def document_quality_model(docs: DataFrame, labels: DataFrame) -> FactorisationMachine | None:
    """The model for the document table, from the labels of documents that aren't held out.

    The training documents are chosen among the labels, so only their texts are moved.
    """
    known = labels.where(~is_held_out() & F.col("quality").isNotNull()).select("doc_id", "quality")
    known = lowest_hashes(known, "doc_id", TRAINING_DOCUMENTS)
    # Repeated ids can give more rows than labels were chosen.
    rows = docs.select("doc_id", "text", "n_chars").join(known, "doc_id").orderBy(hashed("doc_id"), "doc_id")
    return _trained(rows.limit(TRAINING_DOCUMENTS), "text", "n_chars", "quality")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, and whether it is good enough to keep."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    model = document_quality_model(docs, spark.read.parquet(table_path(data_dir, "labels")))
    scored = docs.select("doc_id", is_held_out().alias("held_out"), quality_score(model, F.col("text"), F.col("n_chars")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
