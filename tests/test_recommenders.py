"""Joint effects, latent factors, related films and point-in-time sums, against plain numpy on made-up ratings."""

import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratekit.operators import factors, joint, known
from ratekit.workspace import Workspace


@pytest.fixture
def ws(spark):
    return Workspace.create(spark, "recommender-test")


def made_up(users=40, films=25, n=600, seed=5):
    """Ratings with taste in them: users and films of the same kind get on. Film 0 and user 0 hold a third each."""
    rng = np.random.default_rng(seed)
    user, film = rng.integers(0, users, n), rng.integers(0, films, n)
    user[: n // 3], film[n // 3: 2 * n // 3] = 0, 0
    rating = 3 + 0.3 * np.sin(user) + 0.4 * np.cos(film) + np.where(user % 2 == film % 2, 0.8, -0.8) + rng.normal(size=n) * 0.1
    return user, film, rating


def frame(spark, user, film, rating):
    return spark.createDataFrame(list(zip(user.tolist(), film.tolist(), rating.tolist())), "user_id long, item_id long, rating double")


def plain_solution(user, film, rating, lam):
    """Predictions at the minimum, from the normal equations."""
    users, films = user.max() + 1, film.max() + 1
    design = np.zeros((len(rating), users + films))
    design[np.arange(len(rating)), user] = design[np.arange(len(rating)), users + film] = 1
    effects = np.linalg.solve(design.T @ design + lam * np.eye(users + films), design.T @ (rating - rating.mean()))
    return rating.mean() + design @ effects


@pytest.mark.parametrize("keys", [("item_id", "user_id"), ("user_id", "item_id")])
@pytest.mark.parametrize("lam", [3.0, 0.1])
def test_joint_effects_are_at_the_minimum(spark, ws, keys, lam):
    user, film, rating = made_up()
    table = frame(spark, user, film, rating)
    model = joint.fit_joint_effects(table, keys, lam, ws)
    got = {(r.user_id, r.item_id): r.prediction for r in model.transform(table).collect()}
    want = plain_solution(user, film, rating, lam)
    assert max(abs(got[u, i] - p) for u, i, p in zip(user.tolist(), film.tolist(), want)) < 1e-5


def test_joint_effects_of_equal_ratings_are_zero(spark, ws):
    user, film, rating = made_up(n=50)
    model = joint.fit_joint_effects(frame(spark, user, film, rating * 0 + 4), ("item_id", "user_id"), 3.0, ws)
    assert model.mu == 4 and all(abs(r.effect) < 1e-12 for t in model.tables for r in t.collect())


def test_joint_effects_take_no_more_steps_for_more_groups(spark, ws):
    user, film, rating = made_up(n=300)
    steps = []
    for groups in (1, 400):  # the same ratings by other users of other films
        table = frame(spark, user, film, rating).crossJoin(spark.range(groups))
        table = table.select((F.col("user_id") + 100 * F.col("id")).alias("user_id"), (F.col("item_id") + 100 * F.col("id")).alias("item_id"), "rating")
        own = ws.sub(f"groups-{groups}")
        joint.fit_joint_effects(table, ("item_id", "user_id"), 3.0, own)
        steps.append(len([d for d in os.listdir(own.root.removeprefix("file:")) if d.startswith("step_")]))
    assert steps[0] == steps[1]


def test_joint_effects_need_rows_and_a_penalty(spark, ws):
    table = frame(spark, *made_up(n=9))
    with pytest.raises(ValueError, match="lambda"):
        joint.fit_joint_effects(table, ("item_id", "user_id"), 0.0, ws)
    with pytest.raises(ValueError, match="empty"):
        joint.fit_joint_effects(table.limit(0), ("item_id", "user_id"), 3.0, ws)


def factor_error(spark, ws, rating_of):
    """Errors on new ratings by effects alone and with factors."""
    user, film, rating = made_up(users=80, films=60, n=4500)
    rating, mixed = rating_of(user, film, rating), np.random.default_rng(1).permutation(4500)
    table, held_out = (frame(spark, user[part], film[part], rating[part]) for part in (mixed[:4000], mixed[4000:]))
    effects = joint.fit_joint_effects(table, ("item_id", "user_id"), 3.0, ws.sub("effects"))
    model = factors.fit_factors(table, effects, 3, 1.0, 4, ws.sub("factors"))
    assert len({len(r.vector) for t in model.tables for r in t.collect()}) == 1
    root = F.sqrt(F.avg((F.col("prediction") - F.col("rating")) ** 2))
    return [m.transform(held_out).where("prediction is not null").agg(root).first()[0] for m in (effects, model)]


def test_factors_learn_tastes(spark, ws):
    alone, with_factors = factor_error(spark, ws, lambda user, film, rating: rating)
    assert with_factors < 0.4 * alone


def test_vectors_are_right_for_keys_with_few_and_with_many_ratings(spark, capsys):
    user, film, rating = made_up(n=300)
    vectors = np.random.default_rng(3).normal(size=(25, 2))
    cells = frame(spark, user, film, rating).selectExpr("user_id", "item_id", "1L AS n", "rating AS e", "user_id = 0 AS many_user_id")
    known = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "item_id long, factors array<double>")
    solved = factors.solve_side(cells, "user_id", "item_id", known, 2, 1.5)
    found = {r.user_id: r.factors for r in solved.collect()}
    assert found.keys() == set(user.tolist())
    for u, got in found.items():
        a = vectors[film[user == u]]
        assert np.allclose(got, np.linalg.solve(a.T @ a + 1.5 * np.eye(2), a.T @ rating[user == u]))
    # Ratings of keys with few of them are moved as they are, before they are summed.
    solved.explain()
    assert "REPARTITION_BY_COL" in capsys.readouterr().out


def test_factors_do_no_harm_where_there_is_no_taste(spark, ws):
    noise = np.random.default_rng(2).normal(size=4500)
    alone, with_factors = factor_error(spark, ws, lambda user, film, rating: 3 + 0.3 * np.sin(user) + noise)
    assert with_factors < 1.03 * alone


def plain_related(pairs):
    """All scores of film pairs, user by user."""
    films_of, raters = defaultdict(set), defaultdict(set)
    for u, i in pairs:
        films_of[u].add(i)
        raters[i].add(u)
    base = {j: sum(1 / len(films_of[u]) for u in raters[j]) / len(films_of) for j in raters}
    return {i: {j: sum(1 / len(films_of[u]) for u in raters[i] & raters[j]) / len(raters[i]) - base[j] for j in raters if j != i} for i in raters}


@pytest.mark.parametrize("slice_rows", [500_000, 40, 1])
def test_known_ratings_equal_a_plain_scan(spark, ws, slice_rows):
    rng = np.random.default_rng(4)
    rows = [(i, int(rng.integers(0, 4)) if i % 3 else 0, float(rng.integers(1, 11)) / 2, int(a), int(a + rng.integers(-3, 60)))
            for i, a in enumerate(rng.integers(0, 300, 400))]  # some arrive before they are given
    rows += [(1000, None, 4.0, 50, 60), (1001, None, 2.0, 70, 80)]
    table = spark.createDataFrame(rows, "id long, key long, rating double, asked long, arrived long")
    got = known.add_known(table, "key", F.col("asked"), F.col("arrived"), "rating", "key", ws, slice_rows).collect()
    assert len(got) == len(rows)
    for r in got:
        seen = [rating for i, key, rating, _, arrived in rows if key == r.key and i != r.id and arrived < r.asked]
        assert r.key_n == len(seen) and (r.key_mean == pytest.approx(np.mean(seen)) if seen else r.key_mean is None)


@pytest.mark.parametrize("slice_rows", [500_000, 30])
def test_copies_count_once_and_a_rating_is_moved_once(spark, ws, slice_rows):
    rows = [(i, i % 3 if i % 2 else 0, float(i % 5), i * 10, i * 10 + i % 7) for i in range(100)]
    once, twice = (spark.createDataFrame(r, "id long, key long, rating double, asked long, arrived long") for r in (rows, rows + rows[:50]))
    want, got = (known.add_known(t, "key", F.col("asked"), F.col("arrived"), "rating", "key", ws.sub(name), slice_rows, copies="id")
                 for t, name in ((once, "once"), (twice, "twice")))
    assert sorted(want.collect()) == sorted(got.collect())
    assert sum("Exchange hashpartitioning" in line for line in got._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0].splitlines()) == 1


def test_a_hot_key_is_cut_by_time(spark):
    line = spark.range(4000).select(F.lit(50).alias("item"), (F.col("id") * 1_000_000_000).alias("_at"))
    length = known.slice_length(line, "item", 300)
    assert line.groupBy(F.floor(F.col("_at") / length)).count().agg(F.max("count")).first()[0] <= 300
