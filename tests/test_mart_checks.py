"""Mart integrity checks: the feedback check finds exactly the fact ids whose
dimension row is gone (against a plain Python pass over the collected tables), and
the game mart's key checks report each broken key."""

from __future__ import annotations

from tests.conftest import sf_dir
from tidemart.plans import feedback


def test_orphans_match_a_brute_force_check(spark):
    posts = spark.read.parquet(f"{sf_dir('sf0.001')}/feedback_posts.parquet")
    mart = feedback.build_feedback_mart(posts)
    roles = feedback.DIMENSION_ROLES + ["sentiment"]
    names = {r: {row[f"{r}_id"]: row[f"{r}_name"] for row in mart[f"d_{r}"].collect()} for r in roles}
    # Remove the first name of every dimension, so each role gets orphans.
    dropped = [sorted(v for v in names[r].values() if v is not None)[0] for r in roles]
    damaged = feedback.damage_dimensions(mart, dropped)
    got = sorted(tuple(r) for r in feedback.fact_orphans(damaged).collect())
    kept = {r: {i for i, n in names[r].items() if n not in dropped} for r in roles}
    expected = sorted(
        (r, row["feedback_id"], row[f"{r}_id"])
        for row in mart["fact_user_feedback"].collect()
        for r in roles
        if row[f"{r}_id"] is not None and row[f"{r}_id"] not in kept[r]
    )
    assert got == expected
    assert {r for r, _, _ in got} == set(roles)


def test_game_mart_key_checks_report_each_broken_key(spark):
    from tidemart.plans import games

    catalog = spark.read.parquet(f"{sf_dir('sf0.001')}/catalog_games.parquet")
    usage = spark.read.parquet(f"{sf_dir('sf0.001')}/usage_stats.parquet")
    mart = games.build_game_mart(catalog, usage)
    clean = games.mart_key_problems(mart)
    assert clean and set(clean.values()) == {0}
    broken = dict(mart)
    broken["dim_game"] = mart["dim_game"].unionByName(mart["dim_game"].limit(1))
    broken["dim_genre"] = mart["dim_genre"].limit(0)
    problems = {k: v for k, v in games.mart_key_problems(broken).items() if v}
    assert problems["dim_game.appid duplicate"] == 1
    assert problems["bridge.genre_id orphan"] == mart["bridge_game_genre"].count()
    assert set(problems) == {"dim_game.appid duplicate", "bridge.genre_id orphan"}
