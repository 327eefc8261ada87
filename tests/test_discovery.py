"""Similar items, the monthly backtest and the quality of recommendations against plain versions."""

from collections import defaultdict
from datetime import datetime, timezone
from math import sqrt

import pytest

from kinoscope.operators import backtest


def effects(rows, lam):
    """Mean, item effects and user effects of (user, item, rating) rows."""
    mu = sum(r for *_, r in rows) / len(rows)
    def shrunk(key, residual):
        groups = defaultdict(list)
        for row in rows:
            groups[row[key]].append(residual(row))
        return {k: sum(v) / (len(v) + lam) for k, v in groups.items()}
    items = shrunk(1, lambda r: r[2] - mu)
    return mu, items, shrunk(0, lambda r: r[2] - mu - items[r[1]])


def monthly(rows, lam):
    """A refit per month, in plain Python."""
    months = defaultdict(list)
    for u, i, r, ts in rows:
        months[datetime.fromtimestamp(ts, timezone.utc).date().replace(day=1)].append((u, i, r))
    earlier, out = [], {}
    for month in sorted(months):
        errors = []
        if earlier:
            mu, items, users = effects(earlier, lam)
            errors = [(r - mu - items[i] - users[u], r - mu) for u, i, r in months[month] if i in items and u in users]
        error = lambda k: sqrt(sum(e[k] ** 2 for e in errors) / len(errors)) if errors else None
        out[month] = (len(months[month]), len(errors), error(0), error(1))
        earlier += months[month]
    return out


def found_months(df):
    return {r.month: (r.n_rows, r.n_scored, r.rmse, r.rmse_mean) for r in df.collect()}


def close(a, b):
    return a.keys() == b.keys() and all(a[m] == pytest.approx(b[m], abs=1e-9) for m in a)


def test_a_rating_leaves_its_own_and_earlier_months_alone(spark):
    month = 31 * 86400
    rows = [(u, i, 1.0 + (u * i) % 5, (u + 2 * i) % 9 * month) for u in range(12) for i in range(10)]
    changed = [(u, i, 5.0 if ts == 4 * month and u == 2 else r, ts) for u, i, r, ts in rows]
    run = lambda data: found_months(backtest.monthly_backtest(
        spark.createDataFrame(data, "user_id long, item_id long, rating double, ts long"), 5.0))
    before, after = run(rows), run(changed)
    assert close(before, monthly(rows, 5.0)) and close(after, monthly(changed, 5.0))
    months = sorted(before)
    # Sums of the same numbers may differ in the last digit, by the order of their parts.
    same = lambda m: before[m] == pytest.approx(after[m], abs=1e-12)
    assert all(map(same, months[:4])) and not same(months[5])
    assert backtest.monthly_backtest(spark.createDataFrame([], "user_id long, item_id long, rating double, ts long"), 5.0).count() == 0
