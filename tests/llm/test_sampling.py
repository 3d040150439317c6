"""Rows chosen by a hash of their id."""

from pyspark.sql import functions as F

from panelkit.llm import sampling


def test_the_lowest_hashes_of_each_group_are_candidates(spark):
    rows = spark.range(20_000, numPartitions=50).select("id", F.when(F.col("id") % 100 == 0, "rare").otherwise("common").alias("kind"))
    hashed = [(r.hash, r.id, r.kind) for r in rows.withColumn("hash", sampling.hashed("id")).collect()]
    left = {(r.id, r.kind) for r in sampling.candidates(rows, "id", 150, "kind").collect()}
    for kind in ("rare", "common"):
        lowest = sorted(h for h in hashed if h[2] == kind)[:150]
        assert left >= {(n, k) for _, n, k in lowest}
    # However many rows there are, few of them are left to rank.
    assert sum(kind == "common" for _, kind in left) < 4 * 150


def test_a_fixed_number_of_rows(spark):
    rows = spark.range(5000).withColumn("text", F.lit("x"))
    chosen = sampling.lowest_hashes(rows, "id", 100)
    assert chosen.columns == ["id", "text"] and chosen.count() == 100
    assert chosen.collect() == sampling.lowest_hashes(rows.repartition(7), "id", 100).collect()
    assert sampling.lowest_hashes(rows, "id", 6000).count() == 5000
    assert sampling.lowest_hashes(rows.limit(0), "id", 10).count() == 0
    assert sampling.lowest_hashes(rows.select(F.lit(None).cast("long").alias("id")), "id", 10).count() == 0
