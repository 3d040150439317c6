"""Mix sources by temperature: small sources are repeated, large ones are read once.

A source holding the share ``p`` of all tokens gets a weight in proportion to ``p`` to the power
of an exponent between 0 (all sources alike) and 1 (as they are). The exponent is bisected until
the mix reaches a target entropy or its most repeated source reaches the repetition limit,
whichever comes first. Weights are scaled so that every document is used at least once.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.schema import table_path

MAX_REPEATS = 1.5
# Share of the greatest possible entropy, that of equal weights.
TARGET_ENTROPY = 0.98
BISECTIONS = 60
SEED = 11
# Average number of UTF-8 bytes in a token, for weighing texts without encoding them.
BYTES_PER_TOKEN = 4


def tempered(shares: list[float], exponent: float) -> list[float]:
    """Normalised weights ``share ** exponent``."""
    raw = [p**exponent for p in shares]
    return [r / sum(raw) for r in raw]


def _entropy(weights: list[float]) -> float:
    return -sum(w * math.log(w) for w in weights if w > 0)


def _repeats(shares: list[float], exponent: float) -> list[float]:
    """Times each source is read if the least repeated one is read once."""
    ratio = [w / p for w, p in zip(tempered(shares, exponent), shares)]
    return [r / min(ratio) for r in ratio]


def source_repeats(tokens: dict, target_entropy: float = TARGET_ENTROPY, max_repeats: float = MAX_REPEATS) -> dict:
    """Times to read each source, at least 1 and at most ``max_repeats``.

    A source without tokens is read once. A mix that already has the target entropy stays as it is.
    """
    filled = {s: n for s, n in tokens.items() if n}
    total = sum(filled.values())
    shares = [n / total for n in filled.values()]
    goal = target_entropy * math.log(len(shares)) if shares else 0.0
    flat, own = 0.0, 1.0
    for _ in range(BISECTIONS if shares else 0):
        middle = (flat + own) / 2
        if _entropy(tempered(shares, middle)) > goal or max(_repeats(shares, middle)) > max_repeats:
            flat = middle
        else:
            own = middle
    repeats = dict(zip(filled, _repeats(shares, own))) if shares else {}
    return {s: repeats.get(s, 1.0) for s in tokens}


def mixed(
    docs: DataFrame,
    source_col: str = "source",
    tokens: Column | None = None,
    target_entropy: float = TARGET_ENTROPY,
    max_repeats: float = MAX_REPEATS,
    seed: int = SEED,
) -> DataFrame:
    """Every document as often as its source's weight asks, with ``epoch`` (0 for the first use).

    ``tokens`` gives a document's token count; by default it is estimated from the bytes of
    ``text``. A source read 1.3 times has each document once and a random selection holding 0.3
    of its tokens again. The selection is made in blocks: each block of a source permutes its
    documents and takes the first ones up to its own budget, so a source with any share of the
    rows is spread over many tasks, and the budget is met to within half a document a block.

    A null source is one source of its own. Null and empty texts have no tokens and are used once
    or as often as a whole epoch asks. An input column called ``epoch`` is replaced. Only one
    total per source reaches Spark's driver. An empty table stays empty.
    """
    if tokens is None:
        tokens = F.ceil(F.octet_length(F.coalesce("text", F.lit(""))) / BYTES_PER_TOKEN)
    columns = [c for c in docs.columns if c != "epoch"]
    sized = docs.select(F.struct(*columns).alias("row"), F.col(source_col).alias("source"), tokens.cast("long").alias("tokens"))
    totals = sized.groupBy("source").agg(F.sum("tokens").alias("tokens"), F.count("*").alias("n")).collect()
    repeats = source_repeats({r.source: r.tokens or 0 for r in totals}, target_entropy, max_repeats)
    plan = docs.sparkSession.createDataFrame(
        [(r.source, max(1, math.isqrt(r.n)), int(repeats[r.source]), repeats[r.source] % 1) for r in totals],
        "source string, blocks int, whole int, part double",
    )
    order = F.xxhash64(F.lit(seed), *(F.col(f"row.`{c}`") for c in columns))
    placed = sized.withColumn("order", order).join(
        plan.withColumnRenamed("source", "planned"), F.col("source").cast("string").eqNullSafe(F.col("planned"))
    )
    placed = placed.withColumn("block", F.pmod("order", F.col("blocks")))
    block = Window.partitionBy("source", "block")
    so_far = block.orderBy("order").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    budget = F.sum("tokens").over(block) * F.col("part")
    again = F.sum("tokens").over(so_far) - F.col("tokens") / 2 <= budget
    uses = F.col("whole") + F.when(again & (F.col("part") > 0) & (F.col("tokens") > 0), 1).otherwise(0)
    used = placed.select("row", uses.alias("uses"))
    return used.select("row", F.explode(F.sequence(F.lit(0), F.col("uses") - 1)).alias("epoch")).select("row.*", "epoch")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents a training run reads, and how often, so that small sources carry weight."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    size = F.ceil(F.octet_length(F.coalesce("text", F.lit(""))) / BYTES_PER_TOKEN)
    index = docs.select("doc_id", "source", size.alias("n_tokens"))
    return mixed(index, tokens=F.col("n_tokens"))
