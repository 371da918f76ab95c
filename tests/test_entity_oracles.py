"""Entity queries equal their reference SQL on whole tables (sf0.01 and the
odd-row copy), and every kind is non-empty where the corpus has it."""

import os

import pytest

from folders import data_root
from oracle import assert_same
from textmill.plans import entity_jobs as J

CASES = [
    (J.extract_retweets, J.RETWEETS_SQL),
    (J.extract_mentions, J.MENTIONS_SQL),
    (J.extract_hashtags, J.HASHTAGS_SQL),
    (J.extract_links, J.LINKS_SQL),
    (J.extract_pictures, J.PICTURES_SQL),
    (J.entity_report_job, J.ENTITY_REPORT_SQL),
    (J.monthly_top_hashtags, J.MONTHLY_TOP_HASHTAGS_SQL),
    (J.author_top_entities, J.AUTHOR_TOP_ENTITIES_SQL),
    (J.scraped_entity_agreement, J.SCRAPED_ENTITY_AGREEMENT_SQL),
    (J.entity_frequencies, J.ENTITY_FREQUENCIES_SQL),
    (J.entity_totals, J.ENTITY_TOTALS_SQL),
    (J.top_entities, J.TOP_ENTITIES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, query, sql):
    d = os.path.join(data_root(), folder)
    n = assert_same(query(spark, d), sql, d)
    assert n > 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_strip_links_matches_sql(spark, folder):
    from textmill.plans import cleaning_jobs
    d = os.path.join(data_root(), folder)
    assert_same(cleaning_jobs.strip_links(spark, d), J.STRIP_LINKS_SQL, d)


def test_preview_rows_matches_sql(spark):
    from textmill.plans import cleaning_jobs
    d = os.path.join(data_root(), "odd")
    assert assert_same(cleaning_jobs.preview_rows(spark, d), J.PREVIEW_ROWS_SQL, d, ordered=True) == 5


CLEANING = ["strip_mentions", "drop_stopwords", "strip_punctuation", "collapse_whitespace",
            "strip_digits", "fold_to_ascii", "expand_contractions"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CLEANING)
def test_cleaning_step_matches_sql(spark, folder, name):
    from textmill.plans import cleaning_jobs
    d = os.path.join(data_root(), folder)
    sql = getattr(cleaning_jobs, name.upper() + "_SQL")
    assert assert_same(getattr(cleaning_jobs, name)(spark, d), sql, d) > 0


def test_exact_quantiles_with_a_hot_value(spark):
    from textmill.operators.profiling import exact_quantiles
    import numpy as np
    values = [7] * 300 + list(range(100)) + [None] * 5 + [-3, 10**6]
    df = spark.createDataFrame([(v, None) for v in values], "x long, empty long").repartition(7)
    got = exact_quantiles(df, ["x", "empty"], [0.0, 0.1, 0.25, 0.5, 0.75, 0.99, 1.0], partitions=5)
    kept = np.array([v for v in values if v is not None], dtype=float)
    want = np.quantile(kept, [0.0, 0.1, 0.25, 0.5, 0.75, 0.99, 1.0])
    assert np.allclose(got["x"], want)
    assert got["empty"] == [None] * 7
