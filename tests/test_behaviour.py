"""Models of player behaviour, judged by what happened."""

import numpy as np

from starmart.plans import behaviour
from starmart.plans.warehouse import Warehouse


def ranking_quality(score, came_back):
    """Chance that a player who came back scores higher than one who didn't, ties counting half."""
    order = np.argsort(score, kind="stable")
    _, first, n = np.unique(score[order], return_index=True, return_counts=True)
    rank = np.repeat(first + (n + 1) / 2, n)
    back = came_back[order]
    return (rank[back].sum() - back.sum() * (back.sum() + 1) / 2) / (back.sum() * (~back).sum())


def test_returning_players_score_higher(spark, data_dir):
    sessions = Warehouse(spark, f"{data_dir}/sf0.01").sessions
    scores = behaviour.player_return_report(sessions).toPandas().set_index("user_id")["return_probability"]
    assert scores.between(0, 1).all() and scores.index.is_unique
    known = sessions.where("user_id IS NOT NULL").dropDuplicates(["play_session_id"])
    facts = known.groupBy("user_id").agg(*(behaviour.F.expr(f"count_if(start_datetime {s} '2025-01-01')").alias(n) for n, s in (("before", "<"), ("after", ">="))))
    facts = facts.toPandas().set_index("user_id").loc[scores.index]
    back = (facts["after"] > 0).to_numpy()
    assert ranking_quality(scores.to_numpy(), back) >= ranking_quality(facts["before"].to_numpy(), back) - 0.03
    again = behaviour.player_return_report(sessions.where("start_datetime < '2025-01-01'")).toPandas().set_index("user_id")["return_probability"]
    assert np.allclose(again.loc[scores.index], scores, atol=1e-6)


def spread(points, group):
    return sum(((points[group == g] - points[group == g].mean(axis=0)) ** 2).sum() for g in np.unique(group))


def test_segments_are_tight_and_ordered(spark, data_dir):
    rows = behaviour.player_segments(spark, f"{data_dir}/sf0.01").toPandas()
    points = np.log1p(rows[["sessions", "minutes", "days_away"]].to_numpy(dtype=float))
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    rng, best = np.random.default_rng(0), np.inf
    for _ in range(10):
        centres = points[rng.choice(len(points), 5, replace=False)]
        for _ in range(100):
            group = ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
            centres = np.array([points[group == g].mean(axis=0) if (group == g).any() else centres[g] for g in range(5)])
        best = min(best, spread(points, group))
    assert spread(points, rows["segment"].to_numpy()) <= 1.05 * best
    often = rows.groupby("segment")["sessions"].mean()
    assert list(often.index) == [1, 2, 3, 4, 5] and often.is_monotonic_decreasing
    assert rows.groupby(["sessions", "minutes", "days_away"])["segment"].nunique().max() == 1


def test_nothing_to_learn_from(spark):
    rows = "(1, 5, TIMESTAMP_NTZ '2024-12-05 10:00:00', 3D), (2, 5, TIMESTAMP_NTZ '2024-12-06 10:00:00', -1D), (3, 6, TIMESTAMP_NTZ '2024-12-06 10:00:00', NULL)"
    few = spark.sql(f"SELECT *, id AS play_session_key FROM VALUES {rows} AS t(id, user_id, start_datetime, duration_minutes)").withColumnRenamed("id", "play_session_id")
    scores = {r.user_id: r.return_probability for r in behaviour.player_return_report(few).collect()}
    assert 0 <= scores[6] < scores[5] <= 1
    assert behaviour.player_segments_report(few).count() == 2
    assert behaviour.player_segments_report(few.limit(0)).count() == behaviour.player_return_report(few.limit(0)).count() == 0
