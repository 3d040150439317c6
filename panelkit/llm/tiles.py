"""Compare the rows of a tile with each other and with its visitors, in pairs of bounded blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tile_blocks(counts: DataFrame, block_rows: int) -> DataFrame:
    """``tile, homes, visits``: into how many blocks each tile's own rows and its visitors go.

    ``counts`` has ``tile, home, rows``. Tiles without rows of their own are left out.
    """

    def blocks(home: bool):
        return F.ceil(F.sum(F.when(F.col("home") == home, F.col("rows")).otherwise(0)) / block_rows).cast("int")

    return counts.groupBy("tile").agg(blocks(True).alias("homes"), blocks(False).alias("visits")).where("homes > 0")


def block_pairs(rows: DataFrame, blocks: DataFrame, id_col: str) -> DataFrame:
    """``rows`` with ``tile, low, high, block``, once for each pair of blocks that a row is in.

    ``rows`` has ``tile, home``; blocks are filled by a hash of the id. Every row of a tile meets each
    other row and each visitor of it in exactly one pair. Visitors do not meet each other.
    """
    home = F.col("home")
    number = F.xxhash64(id_col, F.lit("block"))
    block = F.when(home, F.pmod(number, "homes")).otherwise(F.col("homes") + F.pmod(number, F.greatest("visits", F.lit(1))))
    last = F.col("homes") + F.when(home, F.col("visits")).otherwise(0) - 1
    dealt = rows.join(blocks, "tile").withColumn("block", block.cast("int"))
    return (
        dealt.withColumn("other", F.explode(F.sequence(F.lit(0), last)))
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
        .drop("home", "homes", "visits", "other")
    )
