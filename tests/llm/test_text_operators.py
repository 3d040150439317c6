"""Language, quality and token counts: odd texts, and accuracy on held-out documents."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

from panelkit.llm import encoding, language_id, packing, quality, token_counts

ODD_TEXTS = [
    None, "", " ", "\n\n", "a", "a b", "  two  spaces ", "tab\tand\nbreak \n mixed", "non breaking   space",
    "it's 12,5% — ärger 漢字 🙂", "<|endoftext|> inside <|endoftext|>", "x" * 5000, "\x1c odd \x85 breaks", "word " * 3000,
]


def odd_documents(spark):
    rows = [(n, t, "en", "made up", "clash") for n, t in enumerate(ODD_TEXTS + ["a b"])]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, score string")


def test_words_encode_like_the_tokenizers_library():
    path = encoding.vocabulary_path()
    tokenizer = Tokenizer.from_file(path)
    texts = [t or "" for t in ODD_TEXTS]
    expected = [e.ids + [packing.END_ID] for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in packing.encoded(texts, path)] == expected


def test_vocabularies_with_other_rules_are_refused(tmp_path):
    split = pre_tokenizers.ByteLevel
    for n, (rule, normalizer) in enumerate([
        (None, None),
        (pre_tokenizers.Whitespace(), None),
        (split(add_prefix_space=True), None),
        (split(add_prefix_space=False, use_regex=False), None),
        (split(add_prefix_space=False), normalizers.Lowercase()),
    ]):
        tokenizer = Tokenizer(models.BPE({"a": 0, "b": 1}, []))
        if rule:
            tokenizer.pre_tokenizer = rule
        if normalizer:
            tokenizer.normalizer = normalizer
        tokenizer.save(f"{tmp_path}/{n}.json")
        with pytest.raises(ValueError, match="does not split"):
            encoding.load_encoder(f"{tmp_path}/{n}.json")


def test_token_counts_equal_the_library(spark):
    docs = odd_documents(spark)
    frequent = token_counts.frequent_words(docs)
    got = docs.select("doc_id", token_counts.token_count(F.col("text"), frequent).alias("n")).collect()
    tokenizer = Tokenizer.from_file(encoding.vocabulary_path())
    texts = [t or "" for t in ODD_TEXTS + ["a b"]]
    expected = [len(e.ids) for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [r.n for r in sorted(got)] == expected
    assert token_counts.frequent_words(docs.limit(0)) == {}


def test_language_of_odd_texts(spark):
    rows = [(n, t, lang) for n, (t, lang) in enumerate([("the cat and the dog", "en"), ("der hund und die katze", "de")] * 40)]
    net = language_id.fit(spark.createDataFrame(rows + [(99, None, "en"), (98, "x", None)], "doc_id int, text string, lang string"))
    found = odd_documents(spark).union(odd_documents(spark).limit(0)).select("doc_id", "text", language_id.language(F.col("text"), net).alias("l")).collect()
    assert len(found) == len(ODD_TEXTS) + 1
    for r in found:
        letters = any(c.isalpha() for c in r.text or "")
        assert (r.l.lang_pred in ("de", "en")) == letters and 0 <= r.l.score <= 1
    known = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    right = known.where(language_id.language(F.col("text"), net)["lang_pred"] == F.col("lang"))
    assert right.count() == len(rows)


def test_nothing_labelled_means_undetermined(spark):
    docs = odd_documents(spark)
    assert language_id.fit(docs.limit(0)) is None
    assert docs.select(language_id.language(F.col("text"), None)["lang_pred"]).distinct().collect() == [("und",)]
    assert quality.fit(docs.limit(0).withColumns({"n_chars": F.lit(1), "quality": F.lit(1)})) is None


def test_held_out_languages(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "lang")
    found = language_id.document_languages(spark, sf_small).where("held_out").join(docs, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95


def test_held_out_quality(spark, sf_small):
    labels = spark.read.parquet(f"{sf_small}/labels.parquet")
    found = quality.document_quality(spark, sf_small).where("held_out").join(labels, "doc_id")
    right = F.avg((F.col("predicted") == F.col("quality")).cast("int"))
    assert found.agg(right).first()[0] > 0.9
    assert found.where("quality = 1").agg(F.min("predicted")).first()[0] == 1


def test_factorisation_machine_equals_all_pairs():
    rng = np.random.default_rng(1)
    model = quality.FactorisationMachine(0.5, rng.normal(size=9), rng.normal(size=(9, 3)))
    index, value = np.array([1, 4, 7]), np.array([0.5, 1.0, 2.0])
    pairs = sum(model.factors[i] @ model.factors[j] * v * w for i, v in zip(index, value) for j, w in zip(index, value) if i < j)
    assert model.margin(index, value, np.array([0]))[0] == pytest.approx(0.5 + model.weights[index] @ value + pairs)


def test_quality_of_odd_texts(spark):
    docs = odd_documents(spark).withColumn("n_chars", F.when(F.col("doc_id") % 2 == 0, F.length("text")))
    model = quality.fit(docs.withColumn("quality", (F.col("doc_id") % 2).cast("int")))
    scores = [r[0] for r in docs.select(quality.quality_score(model, F.col("text"), F.col("n_chars"))).collect()]
    assert len(scores) == len(ODD_TEXTS) + 1 and all(0 <= s <= 1 for s in scores)
