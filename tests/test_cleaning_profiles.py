"""Whole cleaning profiles on made-up posts."""

import pytest

from textmill.operators import cleaning
from textmill.sources import tables


@pytest.mark.parametrize("profile", ["lda", "kmeans"])
def test_no_capital_survives_a_profile(spark, sf001, profile):
    lex = cleaning.Lexicons.load(spark, sf001)
    clean = cleaning.cleaned(tables.corpus(spark, sf001), profile, lex)
    assert clean.where("clean_text rlike '[A-Z]'").count() == 0


def test_each_lexicon_gives_its_own_lemmas(spark):
    frame = spark.createDataFrame([("went",)], "text string")
    for lemma in ("go", "walk", "run"):
        found = frame.select(cleaning.normalize_terms(frame["text"], spark, {"went": lemma})).first()[0]
        assert found == lemma


def test_snapshot_changes_with_the_files(spark, tmp_path):
    path = str(tmp_path / "posts.parquet")
    spark.range(3).write.parquet(path)
    before = tables.snapshot(spark, str(tmp_path), ("posts",))
    assert before == tables.snapshot(spark, str(tmp_path), ("posts",))
    spark.range(3).write.mode("append").parquet(path)
    assert before != tables.snapshot(spark, str(tmp_path), ("posts",))
