"""Author profiles, influence and post histories against SQL, dense algebra and hand-worked rows."""

import os

import numpy as np
import pytest
from folders import data_root
from oracle import assert_same

from textmill.operators import engagement, network
from textmill.plans import author_jobs


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_author_profile_matches_sql(spark, folder):
    d = os.path.join(data_root(), folder)
    assert assert_same(author_jobs.author_activity_profile(spark, d), author_jobs.AUTHOR_ACTIVITY_SQL, d) > 0


def test_influence_solves_its_equation(spark, odd_dir):
    rows = author_jobs.account_influence_job(spark, odd_dir).collect()
    links = author_jobs.account_links(spark, odd_dir).collect()
    place = {r.author_id: i for i, r in enumerate(rows)}
    weight = np.zeros((len(rows), len(rows)))
    for r in links:
        weight[place[r.source], place[r.target]] = r.weight
    assert len(links) and not weight.diagonal().any()
    x, given = np.array([r.influence for r in rows]), weight.sum(1)
    spread = np.where(given > 0, x / np.maximum(given, 1), 0) @ weight + x[given == 0].sum() / len(rows)
    assert abs(x.sum() - 1) < 1e-9
    assert np.allclose(x, 0.15 / len(rows) + 0.85 * spread, rtol=1e-6, atol=0)
    assert [r.received for r in rows] == weight.sum(0).astype(int).tolist()


def test_influence_without_links_is_even(spark):
    accounts = spark.range(4).withColumnRenamed("id", "account")
    links = spark.createDataFrame([], "source long, target long, weight long")
    assert [r.influence for r in network.influence(accounts, links).collect()] == [0.25] * 4


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(1, 40)]
    star = [(100, i) for i in range(101, 150)]
    links = spark.createDataFrame([*chain, *star, (7, 7), (None, 3), (60, 50)], "u long, v long")
    roots = {r.node: r.root for r in network.connected_components(links).collect()}
    assert roots == {**dict.fromkeys(range(1, 41), 1), **dict.fromkeys(range(100, 150), 100), 50: 50, 60: 50}


def test_history_of_a_post(spark):
    # Made-up observations: a copied row, two records at one time, unknown and falling counts.
    posts = spark.sql("""select * from values (1L, timestamp'2020-01-02', 5L, null), (1L, timestamp'2020-01-02', 5L, null)
                         as t(tweet_id, collected_at, retweets, favorites)""").selectExpr("*", "1 as extra")
    records = spark.sql("""select * from values
        (1L, timestamp'2020-01-01', null, 4L, 1L, 1), (1L, timestamp'2020-01-02', 9L, 9L, 2L, 1),
        (1L, timestamp'2020-01-03', 7L, 3L, 3L, 1), (1L, timestamp'2020-01-03', 8L, 3L, 3L, 2), (2L, timestamp'2020-01-03', null, null, 3L, 3)
        as t(tweet_id, exported_at, retweets, favorites, export_id, record_no)""")
    got = engagement.engagement_history(posts, records).drop("observed_at").orderBy("tweet_id", "observation").collect()
    assert [tuple(r) for r in got] == [
        (1, 1, "export", None, 4, None, None), (1, 2, "posts", 5, None, None, None), (1, 3, "export", 8, 3, 3, -1),
        (2, 1, "export", None, None, None, None),
    ]


def test_gains_add_up_over_whole_tables(spark, sf0001):
    history = author_jobs.engagement_history_job(spark, sf0001).toPandas()
    assert history.groupby("tweet_id").size().max() > 1
    for _, one in history.sort_values("observation").groupby("tweet_id"):
        known = one["retweets"].dropna()
        if len(known):
            assert one["retweets_gain"].sum() == known.iloc[-1] - known.iloc[0]
