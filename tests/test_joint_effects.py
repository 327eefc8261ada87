"""Effects fitted together, against a dense solution, and the significance of gains against plain sums."""

from collections import defaultdict
from math import sqrt

import numpy as np
import pytest

from kinoscope.operators.joint import joint_effects
from kinoscope.plans import base, modeling

RATINGS = "user_id long, item_id long, rating double"


def found(df):
    return {(r.kind, r.id): (r.n, r.effect) for r in df.collect()}


def test_worked_case(spark):
    rows = spark.createDataFrame([(1, 10, 5.0), (1, 20, 3.0), (2, 10, 4.0), (2, 30, 2.0), (3, 20, 1.0)], RATINGS)
    effects = found(joint_effects(rows, 1.0))
    expected = {("item", 10): 61 / 72, ("item", 20): -23 / 36, ("item", 30): -31 / 72,
                ("user", 1): 43 / 72, ("user", 2): -5 / 36, ("user", 3): -49 / 72}
    assert {k: e for k, (_, e) in effects.items()} == pytest.approx(expected, abs=1e-6)
    assert effects["item", 10][0] == 2 and effects["user", 3][0] == 1


def test_equals_the_normal_equations(spark, small_dir):
    rows = [(r.user_id, r.item_id, r.rating) for r in base.dev(spark, small_dir).collect()]
    places = {key: i for i, key in enumerate(sorted({("user", u) for u, *_ in rows} | {("item", i) for _, i, _ in rows}))}
    left, right = np.eye(len(places)) * 5.0, np.zeros(len(places))
    mu = sum(r for *_, r in rows) / len(rows)
    for u, i, r in rows:
        both = [places["user", u], places["item", i]]
        left[np.ix_(both, both)] += 1
        right[both] += r - mu
    solution = np.linalg.solve(left, right)
    effects = found(modeling.joint_effects(spark, small_dir))
    assert effects.keys() == places.keys()
    assert max(abs(effects[key][1] - solution[at]) for key, at in places.items()) < 1e-6


def test_odd_tables(spark):
    assert joint_effects(spark.createDataFrame([], RATINGS), 5.0).count() == 0
    same = joint_effects(spark.createDataFrame([(1, 1, 3.0), (2, 1, 3.0)], RATINGS), 5.0)
    assert {e for _, e in found(same).values()} == {0.0}
    with pytest.raises(ValueError):
        joint_effects(spark.createDataFrame([], RATINGS), 0.0)


def test_significance_of_a_small_case(spark):
    rows = [(u, 1.0 + (u * k) % 5, 3.0, 2.0 + (u + k) % 3, 2.0 + (u + k) % 3) for u in range(9) for k in range(u + 1)]
    unscored = [(1, 4.0, 3.0, None, 3.0), (50, 4.0, None, 3.0, 3.0)]
    schema = "user_id long, rating double, plain double, better double, same double"
    got = {r.step: r for r in modeling.significance(spark.createDataFrame(rows + unscored, schema), ["plain", "better", "same"]).collect()}
    gains = [(u, (r - a) ** 2 - (r - b) ** 2) for u, r, a, b, _ in rows]
    gain = sum(d for _, d in gains) / len(gains)
    users = defaultdict(float)
    for u, d in gains:
        users[u] += d - gain
    error = sqrt(sum(v * v for v in users.values())) / len(gains)
    assert tuple(got[1]) == (1, "better", len(rows), 9, pytest.approx(gain), pytest.approx(error), pytest.approx(gain / error))
    assert tuple(got[2]) == (2, "same", len(rows), 9, 0.0, 0.0, None)
    empty = modeling.significance(spark.createDataFrame(unscored, schema), ["plain", "better", "same"]).collect()
    assert sorted(map(tuple, empty)) == [(1, "better", 0, 0, None, None, None), (2, "same", 0, 0, None, None, None)]


def test_significance_compares_the_single_models(spark, small_dir):
    rows = modeling.gain_significance(spark, small_dir).orderBy("step").collect()
    assert [r.model for r in rows] == ["item", "item_user", "regularized", "week", "week_year"]
    assert len({(r.n_rows, r.n_users) for r in rows}) == 1
    predictions = [job(spark, small_dir) for job in (modeling.model_mean, modeling.model_item, modeling.model_item_user,
                                                     modeling.model_regularized, modeling.model_week, modeling.model_week_year)]
    by_row = [{(r.user_id, r.item_id): (r.rating, r.pred) for r in p.collect()} for p in predictions]
    common = [k for k in by_row[0] if all(p[k][1] is not None for p in by_row)]
    assert rows[0].n_rows == len(common)
    error = [sum((p[k][0] - p[k][1]) ** 2 for k in common) / len(common) for p in by_row]
    assert [r.gain for r in rows] == pytest.approx([a - b for a, b in zip(error, error[1:])], abs=1e-9)
