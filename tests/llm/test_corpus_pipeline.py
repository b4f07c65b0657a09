"""The stages of the corpus pipeline on rows with repeated and missing ids."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string"


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: one row three times, one id with two texts, and two without an id."""
    texts = [(7, "one row that came three times")] * 3 + [
        (8, "first text of this id"), (8, "quite another story under it"), (None, "nobody gave me a number"),
        (None, "this one has no number either"), (9, "12 34"), (None, None)]
    return spark.createDataFrame([(i, t, "en", "s") for i, t in texts], SCHEMA).repartition(3)


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies])
def test_one_of_several_equal_rows_stays(spark, docs, stage):
    written = docs.filter("text rlike '[a-z]'")
    assert Counter(map(tuple, stage(spark, written, "").collect())) == Counter(set(map(tuple, written.collect())))


@pytest.mark.parametrize("lang", ["en", None])
def test_documents_without_text_leave_and_no_others(spark, docs, lang):
    docs = docs.withColumn("lang", F.lit(lang).cast("string"))
    kept = corpus_pipeline.keep_known_languages(spark, docs, "").collect()
    assert Counter(map(tuple, kept)) == Counter(map(tuple, docs.filter("text rlike '[a-z]'").collect()))


def test_the_mix_takes_each_row_at_most_twice(spark, docs):
    before = Counter(map(tuple, docs.collect()))
    after = Counter(map(tuple, corpus_pipeline.mix_sources(spark, docs, "").collect()))
    # A single source is taken one and a half times.
    assert set(after) == set(before) and all(n <= after[row] <= 2 * n for row, n in before.items())


def test_only_wanted_languages_stay(spark):
    # Made-up texts in two languages; every fifth has no label.
    texts = {"en": "the thing with these words is that they are short", "de": "das ist nicht schön aber so ist der Satz"}
    rows = [(i, f"{texts[lang]} {i}", lang if i % 5 else None, "s") for i in range(60) for lang in [["en", "de"][i % 2]]]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = corpus_pipeline.keep_known_languages(spark, docs, "", wanted=["de"]).collect()
    assert {r.doc_id for r in kept} == set(range(1, 60, 2)) and {r.lang for r in kept} == {"de"}
    assert corpus_pipeline.keep_known_languages(spark, docs, "").count() == 60


def test_the_whole_pipeline_gives_ids_that_decode(spark, tmp_path):
    # Made-up documents: copies, near copies, an empty one and one without letters.
    story = " ".join(f"word{i}" for i in range(80))
    texts = [story, story + " ", story + " end", "", None, "12 34", *[f"another text number {i} of {i * 7} about {i * i}" for i in range(30)]]
    spark.createDataFrame([(i, t, "en", f"s{i % 2}", len(t or "")) for i, t in enumerate(texts)],
                          SCHEMA + ", n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.text for r in found} <= set(texts[:3] + texts[6:]) and len([r for r in found if r.text in texts[:3]]) <= 2
    assert found and all(r.token_ids and r.text == texts[r.doc_id] for r in found)
    assert corpus_pipeline.encode_tokens(spark, spark.createDataFrame([], SCHEMA), "").count() == 0
