"""Token counts of whole texts without moving any word between tasks.

A table of the most frequent words and their token counts is sent to every task. Words that it
lacks are encoded once per worker and kept in that worker's own cache.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.encoding import encode, encode_words, split_words, vocabulary_path
from panelkit.llm.sampling import lowest_hashes
from panelkit.schema import table_path

LIMIT = 512
# The shared table's size, the longest word in it, and the texts whose words fill it. They decide
# only how many lookups hit, never a count.
FREQUENT_WORDS = 1 << 15
LONGEST_FREQUENT = 40
SAMPLED_TEXTS = 1000
CACHED_WORDS = 150_000


@functools.lru_cache(maxsize=2)
def _worker_cache(path: str) -> dict[str, int]:
    """Counts of the words that this process has encoded."""
    return {}


def _lengths(path: str, words: list[str]) -> dict[str, int]:
    """The number of tokens of each word after a space."""
    return dict(zip(words, np.diff(encode_words(path, words)[1], prepend=0).tolist()))


def _count(texts: list[str], path: str, frequent: dict[str, int]) -> list[int]:
    cache = _worker_cache(path)
    if len(cache) > CACHED_WORDS:
        cache.clear()
    totals, missed = [], []
    for text in texts:
        first, *words = split_words(text)
        counts = list(map(frequent.get, words))
        missed.append([w for w, n in zip(words, counts) if n is None])
        totals.append(len(encode(path, first)) + sum(filter(None, counts)))
    unknown = list(set().union(*missed).difference(cache))
    cache.update(_lengths(path, unknown))
    return [n + sum(map(cache.__getitem__, words)) for n, words in zip(totals, missed)]


def frequent_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", path: str | None = None) -> dict[str, int]:
    """Token counts of the words most frequent in ``SAMPLED_TEXTS`` texts chosen by a hash of the id."""
    chosen = lowest_hashes(docs.select(id_col), id_col, SAMPLED_TEXTS)
    sample = docs.select(id_col, text_col).join(chosen, id_col, "left_semi")
    words = sample.select(F.explode(F.split(text_col, " ")).alias("word"))
    words = words.where((F.length("word") <= LONGEST_FREQUENT) & ~F.col("word").rlike(r"\s\s"))
    rows = words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(FREQUENT_WORDS).collect()
    return _lengths(path or vocabulary_path(), [r["word"] for r in rows])


def token_count(text: Column, frequent: dict[str, int], path: str | None = None) -> Column:
    """Tokens of each whole text without added special tokens; 0 for a null or empty text.

    A special token's string inside a text counts as that token, as the tokenizer does by default.
    """
    path = path or vocabulary_path()

    @F.arrow_udf("bigint")
    def counted(texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("")
        counts = []
        for start in range(0, len(texts), 256):
            counts += _count(texts[start:start + 256].to_pylist(), path, frequent)
        return pa.array(counts, pa.int64())

    return counted(text)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds a model's usual input."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    counts = docs.select(
        "doc_id",
        F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        token_count(F.col("text"), frequent_words(docs)).alias("n_tokens"),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > LIMIT)
