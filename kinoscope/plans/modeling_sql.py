"""Reference SQL (DuckDB dialect) for effect estimation and single-split models.

Each constant states, over the tables ``ratings`` and ``movies``, the rows
the job of the same name in ``modeling`` returns. ``loess`` writes the
local regression of many series as a self-join and grouped moments.
"""

from kinoscope.plans.ingest_sql import release_year_expr
from kinoscope.plans.preparation_sql import CLEAN_RATINGS, DEV, DEV_DRAWN, week_expr

LAMBDA = 5.0


def days(week: str) -> str:
    return f"CAST({week} - DATE '1970-01-01' AS INTEGER)"


def _fit(degree: int) -> str:
    if degree == 1:
        return "(s2 * t0 - s1 * t1) / nullif(s0 * s2 - s1 * s1, 0)"
    a, b, c = "(s2 * s4 - s3 * s3)", "(s2 * s3 - s1 * s4)", "(s1 * s3 - s2 * s2)"
    return f"({a} * t0 + {b} * t1 + {c} * t2) / nullif({a} * s0 + {b} * s1 + {c} * s2, 0)"


def loess(points: str, span: float, degree: int, targets: str = "SELECT g, x FROM p") -> str:
    """Local fit of each series at ``targets`` (g, x), by default its points. ``points`` yields (g, x, y);
    returns (g, x0, fitted)."""
    return f"""
WITH p AS ({points}),
goal AS ({targets}),
m AS (SELECT g, count(*) AS m FROM p GROUP BY g),
pairs AS (
  SELECT a.g, a.x AS x0, b.x, b.y, abs(b.x - a.x) AS d,
         row_number() OVER (PARTITION BY a.g, a.x ORDER BY abs(b.x - a.x), b.x) AS r
  FROM goal a JOIN p b ON a.g = b.g
),
h AS (
  SELECT pairs.g, x0, d * sqrt(greatest(1.0, {span})) AS h
  FROM pairs JOIN m ON pairs.g = m.g
  WHERE r = least(m.m, CAST(floor(m.m * {span} + 0.00001) AS BIGINT))
),
w AS (
  SELECT g, x0, u, y, pow(1 - pow(abs(u), 3), 3) AS w
  FROM (SELECT pairs.g, pairs.x0, (x - pairs.x0) / h.h AS u, y
        FROM pairs JOIN h ON pairs.g = h.g AND pairs.x0 = h.x0 WHERE d < h.h)
),
mom AS (
  SELECT g, x0, count(*) AS npos, sum(w) AS s0, sum(w * u) AS s1, sum(w * pow(u, 2)) AS s2,
         sum(w * pow(u, 3)) AS s3, sum(w * pow(u, 4)) AS s4,
         sum(w * y) AS t0, sum(w * u * y) AS t1, sum(w * pow(u, 2) * y) AS t2
  FROM w WHERE w > 0 GROUP BY g, x0
)
SELECT p.g, p.x AS x0, CASE WHEN npos >= {degree + 1} THEN {_fit(degree)} END AS fitted
FROM goal p LEFT JOIN mom ON p.g = mom.g AND p.x = mom.x0
"""


# Dev split 80/20 with week and year, test rows with an unseen user or item dropped.
SPLIT_ROWS = f"""
WITH d AS ({DEV_DRAWN}),
     train AS (SELECT * FROM d WHERE NOT drawn)
SELECT user_id, item_id, rating, {week_expr("ts")} AS week, {release_year_expr("title")} AS year,
       CASE WHEN drawn THEN 'test' ELSE 'train' END AS split
FROM d
WHERE NOT drawn OR (item_id IN (SELECT item_id FROM train) AND user_id IN (SELECT user_id FROM train))
"""

TRAIN = f"SELECT * FROM ({SPLIT_ROWS}) WHERE split = 'train'"
TEST = f"SELECT * FROM ({SPLIT_ROWS}) WHERE split = 'test'"


def item_user_effects(rows: str, lam: float, offsets: str = "0") -> str:
    """mu, b_item and b_user of ``rows`` shrunk by ``lam``; ``offsets`` is the sum of earlier effects."""
    return f"""
WITH r AS ({rows}),
     mu AS (SELECT avg(rating) AS mu FROM r),
     bi AS (SELECT item_id, count(*) AS n, sum(rating - mu - ({offsets})) / (count(*) + {lam}) AS b_item
            FROM r, mu GROUP BY item_id),
     bu AS (SELECT user_id, count(*) AS n,
                   sum(rating - mu - ({offsets}) - b_item) / (count(*) + {lam}) AS b_user
            FROM r JOIN bi ON r.item_id = bi.item_id, mu GROUP BY user_id)
"""


ITEM_EFFECT = f"""
WITH r AS ({TRAIN}), mu AS (SELECT avg(rating) AS mu FROM r)
SELECT item_id, count(*) AS n, avg(rating - mu) AS b_item FROM r, mu GROUP BY item_id
"""

USER_EFFECT = f"""
{item_user_effects(TRAIN, 0.0)}
SELECT user_id, n, b_user FROM bu
"""

REGULARIZED_ITEM_EFFECT = f"""
{item_user_effects(TRAIN, LAMBDA)}
SELECT item_id, n, b_item FROM bi
"""

REGULARIZED_USER_EFFECT = f"""
{item_user_effects(TRAIN, LAMBDA)}
SELECT user_id, n, b_user FROM bu
"""

MODEL_MEAN = f"""
SELECT t.user_id, t.item_id, t.rating, (SELECT avg(rating) FROM ({TRAIN})) AS pred FROM ({TEST}) t
"""

MODEL_ITEM = f"""
{item_user_effects(TRAIN, 0.0)}
SELECT t.user_id, t.item_id, t.rating, mu + b_item AS pred
FROM ({TEST}) t CROSS JOIN mu LEFT JOIN bi ON t.item_id = bi.item_id
"""


def _item_user_model(lam: float) -> str:
    return f"""
{item_user_effects(TRAIN, lam)}
SELECT t.user_id, t.item_id, t.rating, mu + b_item + b_user AS pred
FROM ({TEST}) t CROSS JOIN mu LEFT JOIN bi ON t.item_id = bi.item_id LEFT JOIN bu ON t.user_id = bu.user_id
"""


MODEL_ITEM_USER = _item_user_model(0.0)
MODEL_REGULARIZED = _item_user_model(LAMBDA)


def _rmse(name: str, predictions: str) -> str:
    return f"""
SELECT '{name}' AS model, count(*) AS n,
       CASE WHEN count(pred) = count(*) THEN sqrt(avg(pow(rating - pred, 2))) END AS rmse
FROM ({predictions})
"""


RMSE = " UNION ALL ".join(_rmse(n, q) for n, q in [
    ("mean", MODEL_MEAN), ("item", MODEL_ITEM), ("item_user", MODEL_ITEM_USER), ("regularized", MODEL_REGULARIZED)])

BASELINE_COMPARISON = f"""
WITH e AS ({" UNION ALL ".join(_rmse(n, q) for n, q in [
    ("mean", MODEL_MEAN), ("item", MODEL_ITEM), ("item_user", MODEL_ITEM_USER)])}),
     s AS (SELECT * FROM (VALUES (1, 'mean'), (2, 'item'), (3, 'item_user')) v(step, model))
SELECT CAST(s.step AS INTEGER) AS step, s.model, e.rmse, (SELECT rmse FROM e WHERE model = 'mean') - e.rmse AS gain
FROM s JOIN e ON s.model = e.model
"""


def week_year_model(rows: str, lam: float, week: tuple, year: tuple | None, weeks_of: str | None = None) -> str:
    """CTEs mu, bw (x0 = week days), byr (x0 = year), bi, bu fitted in sequence on ``rows``.

    The week effect is evaluated at every week of ``weeks_of``, by default of ``rows``."""
    weeks = f'SELECT DISTINCT 0 AS g, {days("week")} AS x FROM ({weeks_of})' if weeks_of else "SELECT g, x FROM p"
    year_part = ""
    offsets = "b_week"
    source = "rw"
    if year is not None:
        year_part = f""",
     yp AS (SELECT 0 AS g, year AS x, avg(rating - mu - b_week) AS y FROM rw WHERE year IS NOT NULL GROUP BY year),
     byr AS (SELECT x0, fitted AS b_year FROM ({loess("SELECT * FROM yp", *year)})),
     ry AS (SELECT rw.*, b_year FROM rw JOIN byr ON rw.year = byr.x0)"""
        offsets = "b_week + b_year"
        source = "ry"
    return f"""
WITH r AS ({rows}),
     mu AS (SELECT avg(rating) AS mu FROM r),
     wp AS (SELECT 0 AS g, {days("week")} AS x, avg(rating - mu) AS y FROM r, mu GROUP BY week),
     bw AS (SELECT x0, fitted AS b_week FROM ({loess("SELECT * FROM wp", *week, weeks)})),
     rw AS (SELECT r.*, mu, b_week FROM r CROSS JOIN mu JOIN bw ON {days("r.week")} = bw.x0){year_part},
     bi AS (SELECT item_id, sum(rating - mu - ({offsets})) / (count(*) + {lam}) AS b_item
            FROM {source} GROUP BY item_id),
     bu AS (SELECT user_id, sum(rating - mu - ({offsets}) - b_item) / (count(*) + {lam}) AS b_user
            FROM {source} JOIN bi ON {source}.item_id = bi.item_id GROUP BY user_id)
"""


MODEL_WEEK = f"""
{week_year_model(TRAIN, LAMBDA, (0.5, 1), None)}
SELECT t.user_id, t.item_id, t.rating, mu + b_week + b_item + b_user AS pred
FROM ({TEST}) t CROSS JOIN mu LEFT JOIN bw ON {days("t.week")} = bw.x0
LEFT JOIN bi ON t.item_id = bi.item_id LEFT JOIN bu ON t.user_id = bu.user_id
"""

MODEL_WEEK_YEAR = f"""
{week_year_model(TRAIN + " AND year IS NOT NULL", LAMBDA, (0.5, 1), (0.9, 2), TRAIN)}
SELECT t.user_id, t.item_id, t.rating, mu + b_week + b_year + coalesce(b_item, 0) + coalesce(b_user, 0) AS pred
FROM ({TEST}) t CROSS JOIN mu LEFT JOIN bw ON {days("t.week")} = bw.x0 LEFT JOIN byr ON t.year = byr.x0
LEFT JOIN bi ON t.item_id = bi.item_id LEFT JOIN bu ON t.user_id = bu.user_id
"""

DEV_FEATURES = f"""
SELECT user_id, item_id, rating, genres, {week_expr("ts")} AS week, {release_year_expr("title")} AS year
FROM ({DEV})
"""

WEEK_EFFECT = f"""
WITH r AS ({DEV_FEATURES}),
     mu AS (SELECT avg(rating) AS mu FROM r),
     wp AS (SELECT 0 AS g, {days("week")} AS x, count(*) AS n, avg(rating - mu) AS y FROM r, mu GROUP BY week)
SELECT CAST(DATE '1970-01-01' + x AS DATE) AS week, n, y, fitted AS b_week
FROM wp JOIN ({loess("SELECT g, x, y FROM wp", 0.5, 1)}) f ON wp.x = f.x0
"""

YEAR_EFFECT = f"""
WITH r AS ({DEV_FEATURES}),
     mu AS (SELECT avg(rating) AS mu FROM r),
     wp AS (SELECT 0 AS g, {days("week")} AS x, avg(rating - mu) AS y FROM r, mu GROUP BY week),
     bw AS (SELECT x0, fitted AS b_week FROM ({loess("SELECT * FROM wp", 0.5, 1)})),
     yp AS (SELECT 0 AS g, year AS x, count(*) AS n, avg(rating - mu - b_week) AS y
            FROM r CROSS JOIN mu JOIN bw ON {days("r.week")} = bw.x0 WHERE year IS NOT NULL GROUP BY year)
SELECT CAST(x AS INTEGER) AS year, n, y, fitted AS b_year
FROM yp JOIN ({loess("SELECT g, x, y FROM yp", 0.9, 2)}) f ON yp.x = f.x0
"""

# The weekly mean rating of the clean ratings as one series.
WEEKLY_SERIES = f"""
SELECT 0 AS g, {days(week_expr("ts"))} AS x, avg(rating) AS y FROM ({CLEAN_RATINGS}) GROUP BY x
"""

LOESS_SMOOTH = f"""
WITH s AS ({WEEKLY_SERIES})
SELECT CAST(DATE '1970-01-01' + x AS DATE) AS week, CAST(x AS INTEGER) AS x, y, fitted
FROM s JOIN ({loess("SELECT * FROM s", 0.3, 2)}) f ON s.x = f.x0
"""

SHRUNK_WEEK_EFFECT = f"""
WITH r AS ({DEV_FEATURES}),
     mu AS (SELECT avg(rating) AS mu FROM r),
     wp AS (SELECT 0 AS g, {days("week")} AS x, count(*) AS n, sum(rating - mu) / (count(*) + {LAMBDA}) AS y
            FROM r, mu GROUP BY week)
SELECT CAST(DATE '1970-01-01' + x AS DATE) AS week, n, y, fitted AS b_week
FROM wp JOIN ({loess("SELECT g, x, y FROM wp", 0.5, 1)}) f ON wp.x = f.x0
"""

GENRE_EFFECT = f"""
{item_user_effects(DEV_FEATURES, 0.0)}
SELECT r.genres, count(*) AS n, avg(rating - (mu + b_item + b_user)) AS b_genre
FROM r CROSS JOIN mu JOIN bi ON r.item_id = bi.item_id JOIN bu ON r.user_id = bu.user_id
WHERE r.genres IS NOT NULL AND r.genres <> ''
GROUP BY r.genres
"""

RATING_COUNT_EFFECT = f"""
{item_user_effects(DEV_FEATURES, LAMBDA)}
SELECT CAST(floor(log2(bi.n)) AS INTEGER) AS band, count(DISTINCT r.item_id) AS n_items, count(*) AS n_rows,
       avg(rating - (mu + b_item + b_user)) AS b_count
FROM r CROSS JOIN mu JOIN bi ON r.item_id = bi.item_id JOIN bu ON r.user_id = bu.user_id
GROUP BY band
"""
