"""The corpus pipeline on odd rows: what each stage keeps, and which columns it returns."""

import random

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, kept string, component string, epoch int"
LABELS = "doc_id bigint, quality int, toxic int"


def made_up_documents():
    """Good documents are made of words, bad ones of symbols; ids from 900 on are the odd rows."""
    rng = random.Random(8)
    words = [f"word{i}" for i in range(300)]
    good = [" ".join(rng.choices(words, k=rng.randint(60, 90))) for _ in range(120)]
    bad = ["$$ ## " * rng.randint(5, 40) + f"{n}" for n in range(60)]
    rows = [(n, t, "en", "web" if n % 3 else "books") for n, t in enumerate(good + bad)]
    odd = [
        (900, good[0].replace(" ", "  "), "en", "web"),
        (901, good[1] + " \n", None, None),
        (902, " ".join(good[2:60]) * 8, "en", None),
        (903, None, None, None),
        (904, "", "en", "web"),
        (None, good[3] + " without id", None, "web"),
        (905, good[4] + " same row", "en", "web"),
        (905, good[4] + " same row", "en", "web"),
        (906, good[5], "en", "web"),
        (906, " ".join(good[60:63]) + " another text of the same id", "en", "web"),
    ]
    documents = [(*r, len(r[1]) if r[1] else None, "clash", None, 7) for r in rows + odd]
    labels = [(n, int(n < 120), 0) for n in range(180)] + [(181, None, None)]
    return documents, labels


def stored(spark, folder, documents, labels):
    spark.createDataFrame(documents, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, LABELS).write.parquet(f"{folder}/labels.parquet")
    return spark.read.parquet(f"{folder}/documents.parquet")


def test_each_stage_keeps_what_it_should(spark, scratch):
    docs = stored(spark, scratch, *made_up_documents())
    columns, kept = docs.columns, []
    for _, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.written(stage(spark, docs, scratch))
        kept.append([r.doc_id for r in docs.select("doc_id").collect()])
        assert docs.columns == columns or len(kept) == len(corpus_pipeline.STAGES)
    good, distinct, apart, mixed, packed = kept
    assert set(range(120)) <= set(good) and not set(range(120, 180)) & set(good)
    assert {900, 902, 905, None} <= set(good)
    assert set(range(120)) <= set(distinct) and 900 not in distinct
    assert distinct.count(905) == 1 and distinct.count(906) == 1
    assert set(apart) <= set(distinct) and {0, 902, 906, None} <= set(apart)
    assert set(mixed) == set(apart) == set(packed)


def test_an_empty_table_passes_through(spark, scratch):
    stored(spark, scratch, [], [])
    assert corpus_pipeline.run(spark, scratch).count() == 0
