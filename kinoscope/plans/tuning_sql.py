"""Reference SQL (DuckDB dialect) for cross-validation, the staged search and the final model.

Each fold's model is fitted on the development rows of the other four
folds, mu included, and scores the fold's covered rows; the cross-validated
error is the plain mean of the five fold RMSEs. The four search stages,
the final fit and its uses are one chain of materialized steps.
"""

from kinoscope.plans.ingest_sql import release_year_expr
from kinoscope.plans.preparation_sql import (CATALOGUE, COVERED_FOLDS, DEV, DEV_FOLDS, PREPARE_FEATURES, VALIDATION,
                                             week_expr)

CV_LAMBDA = 5.0

DERIVE_DEV = f"SELECT *, {week_expr('ts')} AS week, {release_year_expr('title')} AS year FROM ({DEV})"
DERIVE_VALIDATION = f"SELECT *, {week_expr('ts')} AS week, {release_year_expr('title')} AS year FROM ({VALIDATION})"

FOLD_ROWS = f"""
SELECT f.user_id, f.item_id, d.rating, f.fold, f.covered
FROM ({COVERED_FOLDS}) f JOIN ({DEV_FOLDS}) d ON f.user_id = d.user_id AND f.item_id = d.item_id
"""


def fold_errors(grid: str) -> str:
    """(grid_idx, fold, n_scored, rmse) for a grid of (grid_idx, lam)."""
    return f"""
WITH f AS ({FOLD_ROWS}),
     grid AS ({grid}),
     tr AS (SELECT g.g, f.* FROM f JOIN range(1, 6) g(g) ON f.fold <> g.g),
     mu AS (SELECT g, avg(rating) AS mu FROM tr GROUP BY g),
     items AS (SELECT tr.g, item_id, count(*) AS n, sum(rating - mu) AS s
               FROM tr JOIN mu ON tr.g = mu.g GROUP BY tr.g, item_id),
     bi AS (SELECT grid_idx, g, item_id, s / (n + lam) AS b_item FROM items, grid),
     bu AS (SELECT bi.grid_idx, tr.g, tr.user_id,
                   sum(rating - mu - b_item) / (count(*) + any_value(lam)) AS b_user
            FROM tr JOIN mu ON tr.g = mu.g
            JOIN bi ON bi.g = tr.g AND bi.item_id = tr.item_id
            JOIN grid ON grid.grid_idx = bi.grid_idx
            GROUP BY bi.grid_idx, tr.g, tr.user_id),
     scored AS (
       SELECT grid.grid_idx, f.fold, f.rating, mu + b_item + b_user AS pred
       FROM f CROSS JOIN grid JOIN mu ON mu.g = f.fold
       LEFT JOIN bi ON bi.grid_idx = grid.grid_idx AND bi.g = f.fold AND bi.item_id = f.item_id
       LEFT JOIN bu ON bu.grid_idx = grid.grid_idx AND bu.g = f.fold AND bu.user_id = f.user_id
       WHERE f.covered
     )
SELECT grid_idx, fold, count(*) AS n_scored,
       CASE WHEN count(pred) = count(*) THEN sqrt(avg(pow(rating - pred, 2))) END AS rmse
FROM scored GROUP BY grid_idx, fold
"""


CROSS_VALIDATE = f"""
WITH e AS ({fold_errors(f"SELECT 1 AS grid_idx, {CV_LAMBDA} AS lam")}),
     per AS (SELECT CAST(k.fold AS INTEGER) AS fold, CAST(coalesce(e.n_scored, 0) AS BIGINT) AS n_scored, e.rmse
             FROM range(1, 6) k(fold) LEFT JOIN e ON e.fold = k.fold)
SELECT fold, n_scored, rmse, (SELECT CASE WHEN count(rmse) = 5 THEN avg(rmse) END FROM per) AS cv_rmse FROM per
"""

# Lambda from 3.0 to 6.0 by 0.1, computed from integers.
LAMBDA_GRID = "SELECT CAST(i AS INTEGER) AS grid_idx, (29 + i) / 10 AS lam FROM range(1, 32) t(i)"

TUNE_LAMBDA = f"""
WITH e AS ({fold_errors(LAMBDA_GRID)}),
     curve AS (
       SELECT grid.grid_idx, grid.lam,
              (SELECT CASE WHEN count(rmse) = 5 THEN avg(rmse) END FROM e WHERE e.grid_idx = grid.grid_idx) AS rmse
       FROM ({LAMBDA_GRID}) grid
     )
SELECT grid_idx, lam AS "lambda", rmse,
       rmse IS NOT NULL AND row_number() OVER (ORDER BY rmse ASC NULLS LAST, grid_idx) = 1 AS is_best
FROM curve
"""

BEST_CANDIDATE = f"""
SELECT grid_idx, "lambda", rmse FROM ({TUNE_LAMBDA}) WHERE rmse IS NOT NULL ORDER BY rmse, grid_idx LIMIT 1
"""


def _fit_by_degree() -> str:
    a, b, c = "(s2 * s4 - s3 * s3)", "(s2 * s3 - s1 * s4)", "(s1 * s3 - s2 * s2)"
    return f"""CASE WHEN degree = 1 THEN (s2 * t0 - s1 * t1) / nullif(s0 * s2 - s1 * s1, 0)
            ELSE ({a} * t0 + {b} * t1 + {c} * t2) / nullif({a} * s0 + {b} * s1 + {c} * s2, 0) END"""


def loess_grid(points: str, settings: str, targets: str = "SELECT g, x FROM p") -> str:
    """LOESS of series (g, x, y) under settings (g, c, span, degree) at ``targets`` (g, x), by default
    the points; returns (g, c, x0, fitted)."""
    return f"""
WITH p AS ({points}),
     st AS ({settings}),
     goal AS ({targets}),
     m AS (SELECT g, count(*) AS m FROM p GROUP BY g),
     pairs AS (
       SELECT a.g, a.x AS x0, b.x, b.y, abs(b.x - a.x) AS d,
              row_number() OVER (PARTITION BY a.g, a.x ORDER BY abs(b.x - a.x), b.x) AS r
       FROM goal a JOIN p b ON a.g = b.g
     ),
     h AS (
       SELECT st.g, st.c, pairs.x0, pairs.d * sqrt(greatest(1.0, st.span)) AS h
       FROM st JOIN m ON st.g = m.g
       JOIN pairs ON pairs.g = st.g AND pairs.r = least(m.m, CAST(floor(m.m * st.span + 0.00001) AS BIGINT))
     ),
     w AS (
       SELECT g, c, x0, u, y, pow(1 - pow(abs(u), 3), 3) AS w
       FROM (SELECT h.g, h.c, h.x0, (pairs.x - h.x0) / h.h AS u, pairs.y
             FROM h JOIN pairs ON pairs.g = h.g AND pairs.x0 = h.x0 WHERE pairs.d < h.h)
     ),
     mom AS (
       SELECT g, c, x0, count(*) AS npos, sum(w) AS s0, sum(w * u) AS s1, sum(w * pow(u, 2)) AS s2,
              sum(w * pow(u, 3)) AS s3, sum(w * pow(u, 4)) AS s4,
              sum(w * y) AS t0, sum(w * u * y) AS t1, sum(w * pow(u, 2) * y) AS t2
       FROM w WHERE w > 0 GROUP BY g, c, x0
     )
SELECT st.g, st.c, p.x AS x0, CASE WHEN npos >= degree + 1 THEN {_fit_by_degree()} END AS fitted
FROM st JOIN goal p ON st.g = p.g LEFT JOIN mom ON mom.g = st.g AND mom.c = st.c AND mom.x0 = p.x
"""


# Covered folds with the features every chain needs; week as days since 1970-01-01.
FEATURE_FOLDS = f"""
SELECT f.user_id, f.item_id, d.rating, f.fold, f.covered, CAST(f.week - DATE '1970-01-01' AS INTEGER) AS week,
       f.year
FROM ({COVERED_FOLDS}) f JOIN ({DEV_FOLDS}) d ON f.user_id = d.user_id AND f.item_id = d.item_id
"""


def chain_cv(grid: str, with_year: bool) -> str:
    """(c, fold, n_scored, rmse) of week(-year)-item-user chains cross-validated over the grid.

    grid: (c, lam, wspan, wdeg, yspan, ydeg). With a year effect, only rows with a release
    year are fitted. All covered rows are scored: the week smoother is evaluated at every week of the other
    folds, and an item or user without a fitted row has effect 0.
    """
    keep = "WHERE year IS NOT NULL" if with_year else ""
    year_cte = ""
    offsets = "b_week"
    if with_year:
        year_cte = f""",
     yp AS (SELECT tw.g, tw.c, year AS x, avg(rating - mu - b_week) AS y FROM tw GROUP BY tw.g, tw.c, year),
     yfit AS (SELECT * FROM ({loess_grid("SELECT g * 1000 + c AS g, x, y FROM yp",
                                          "SELECT g * 1000 + c AS g, 0 AS c, yspan AS span, ydeg AS degree "
                                          "FROM range(1, 6) t(g), grid")})),
     byr AS (SELECT g // 1000 AS g, g % 1000 AS c, x0 AS year, fitted AS b_year FROM yfit),
     tw2 AS (SELECT tw.*, b_year FROM tw JOIN byr ON byr.g = tw.g AND byr.c = tw.c AND byr.year = tw.year)"""
        offsets = "b_week + b_year"
    source = "tw2" if with_year else "tw"
    return f"""
WITH f AS ({FEATURE_FOLDS}),
     grid AS ({grid}),
     tr AS (SELECT g.g, f.* FROM f JOIN range(1, 6) g(g) ON f.fold <> g.g {keep}),
     mu AS (SELECT g, avg(rating) AS mu FROM tr GROUP BY g),
     wp AS (SELECT tr.g, week AS x, avg(rating - mu) AS y FROM tr JOIN mu ON tr.g = mu.g GROUP BY tr.g, week),
     wfit AS (SELECT * FROM ({loess_grid("SELECT * FROM wp",
                                          "SELECT t.g, c, wspan AS span, wdeg AS degree FROM range(1, 6) t(g), grid",
                                          "SELECT DISTINCT t.g, week AS x FROM f JOIN range(1, 6) t(g) ON fold <> t.g")})),
     bw AS (SELECT g, c, x0 AS week, fitted AS b_week FROM wfit),
     tw AS (SELECT tr.*, grid.c, grid.lam, mu, b_week FROM tr JOIN mu ON tr.g = mu.g CROSS JOIN grid
            JOIN bw ON bw.g = tr.g AND bw.c = grid.c AND bw.week = tr.week){year_cte},
     bi AS (SELECT g, c, item_id, sum(rating - mu - ({offsets})) / (count(*) + any_value(lam)) AS b_item
            FROM {source} GROUP BY g, c, item_id),
     bu AS (SELECT s.g, s.c, s.user_id, sum(rating - mu - ({offsets}) - b_item) / (count(*) + any_value(lam)) AS b_user
            FROM {source} s JOIN bi ON bi.g = s.g AND bi.c = s.c AND bi.item_id = s.item_id GROUP BY s.g, s.c, s.user_id),
     nullfit AS (SELECT g, c FROM bw WHERE b_week IS NULL
                 {"UNION SELECT g, c FROM byr WHERE b_year IS NULL" if with_year else ""}),
     scored AS (
       SELECT grid.c, d.fold, d.rating,
              mu + b_week {"+ b_year" if with_year else ""} + coalesce(b_item, 0) + coalesce(b_user, 0) AS pred,
              EXISTS (SELECT 1 FROM nullfit n WHERE n.g = d.fold AND n.c = grid.c) AS bad
       FROM f d CROSS JOIN grid JOIN mu ON mu.g = d.fold
       LEFT JOIN bw ON bw.g = d.fold AND bw.c = grid.c AND bw.week = d.week
       {"LEFT JOIN byr ON byr.g = d.fold AND byr.c = grid.c AND byr.year = d.year" if with_year else ""}
       LEFT JOIN bi ON bi.g = d.fold AND bi.c = grid.c AND bi.item_id = d.item_id
       LEFT JOIN bu ON bu.g = d.fold AND bu.c = grid.c AND bu.user_id = d.user_id
       WHERE d.covered
     )
SELECT c, fold, count(*) AS n_scored,
       CASE WHEN count(pred) = count(*) AND NOT bool_or(bad) THEN sqrt(avg(pow(rating - pred, 2))) END AS rmse
FROM scored GROUP BY c, fold
"""


def curve(grid: str, columns: str, with_year: bool) -> str:
    """Tuning curve over ``grid`` (c, lam, wspan, wdeg, yspan, ydeg): ``columns``, rmse and is_best.

    A candidate whose smoother gives a null fit at any point of any fold gets a null rmse.
    """
    return f"""
WITH e AS ({chain_cv(grid, with_year)}),
     grid AS ({grid}),
     c AS (
       SELECT grid.*, (SELECT CASE WHEN count(rmse) = 5 THEN avg(rmse) END FROM e WHERE e.c = grid.c) AS rmse
       FROM grid
     )
SELECT {columns}, rmse,
       rmse IS NOT NULL AND row_number() OVER (ORDER BY rmse ASC NULLS LAST, c) = 1 AS is_best
FROM c
"""


# The staged search as one chain of materialized steps, so each stage runs once.
WEEK_GRID = """
SELECT CAST(row_number() OVER (ORDER BY d, s) AS INTEGER) AS c, (SELECT lam FROM best_lambda) AS lam,
       CAST(s AS DOUBLE) AS wspan, CAST(d AS INTEGER) AS wdeg, 0.0 AS yspan, 0 AS ydeg
FROM (SELECT unnest([0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0, 2.0, 5.0, 10.0]) AS s) spans,
     (SELECT unnest([1, 2]) AS d) degrees
"""

YEAR_GRID = """
SELECT CAST(row_number() OVER (ORDER BY d, s) AS INTEGER) AS c, (SELECT lam FROM best_lambda) AS lam,
       w.wspan, w.wdeg, CAST(s AS DOUBLE) AS yspan, CAST(d AS INTEGER) AS ydeg
FROM (SELECT unnest([0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS s) spans,
     (SELECT unnest([1, 2]) AS d) degrees, best_week w
"""

FINAL_LAMBDA_GRID = """
SELECT CAST(i AS INTEGER) AS c, (39 + i) / 10 AS lam, w.wspan, w.wdeg, y.yspan, y.ydeg
FROM range(1, 22) t(i), best_week w, best_year y
"""

STAGES = [
    ("best_lambda", f'SELECT "lambda" AS lam FROM ({BEST_CANDIDATE})'),
    ("week_curve", curve(WEEK_GRID, "CAST(c AS INTEGER) AS grid_idx, wspan AS span, wdeg AS degree", False)),
    ("best_week", "SELECT span AS wspan, degree AS wdeg FROM week_curve WHERE is_best"),
    ("year_curve", curve(YEAR_GRID, "CAST(c AS INTEGER) AS grid_idx, yspan AS span, ydeg AS degree", True)),
    ("best_year", "SELECT span AS yspan, degree AS ydeg FROM year_curve WHERE is_best"),
    ("lambda_curve", curve(FINAL_LAMBDA_GRID, 'CAST(c AS INTEGER) AS grid_idx, lam AS "lambda"', True)),
    ("prm", """SELECT r.lam, w.wspan, w.wdeg, y.yspan, y.ydeg
               FROM (SELECT "lambda" AS lam FROM lambda_curve WHERE is_best) r, best_week w, best_year y"""),
]


def stages_until(last: str) -> str:
    """A WITH list of the staged search up to and including ``last``."""
    names = [n for n, _ in STAGES]
    chosen = STAGES[: names.index(last) + 1]
    return "WITH " + ",\n     ".join(f"{n} AS MATERIALIZED ({q})" for n, q in chosen)


TUNE_WEEK_SMOOTHER = f"{stages_until('week_curve')}\nSELECT * FROM week_curve"
TUNE_YEAR_SMOOTHER = f"{stages_until('year_curve')}\nSELECT * FROM year_curve"
RETUNE_LAMBDA = f"{stages_until('lambda_curve')}\nSELECT * FROM lambda_curve"

# The full chain refitted on every dev row with a release year.
FINAL_EFFECTS = f"""
{stages_until('prm')},
     r AS (SELECT user_id, item_id, rating, CAST(week - DATE '1970-01-01' AS INTEGER) AS week, year
           FROM ({DERIVE_DEV}) WHERE year IS NOT NULL),
     mu AS (SELECT avg(rating) AS mu FROM r),
     wp AS (SELECT 0 AS g, week AS x, avg(rating - mu) AS y FROM r, mu GROUP BY week),
     bw AS (SELECT x0 AS week, fitted AS b_week
            FROM ({loess_grid("SELECT * FROM wp", "SELECT 0 AS g, 0 AS c, wspan AS span, wdeg AS degree FROM prm")})),
     rw AS (SELECT r.*, mu, b_week FROM r CROSS JOIN mu JOIN bw ON bw.week = r.week),
     yp AS (SELECT 0 AS g, year AS x, avg(rating - mu - b_week) AS y FROM rw GROUP BY year),
     byr AS (SELECT x0 AS year, fitted AS b_year
             FROM ({loess_grid("SELECT * FROM yp", "SELECT 0 AS g, 0 AS c, yspan AS span, ydeg AS degree FROM prm")})),
     ry AS (SELECT rw.*, b_year FROM rw JOIN byr ON byr.year = rw.year),
     bi AS (SELECT item_id, sum(rating - mu - b_week - b_year) / (count(*) + any_value(lam)) AS b_item
            FROM ry, prm GROUP BY item_id),
     bu AS (SELECT user_id, sum(rating - mu - b_week - b_year - b_item) / (count(*) + any_value(lam)) AS b_user
            FROM ry JOIN bi ON ry.item_id = bi.item_id, prm GROUP BY user_id)
"""

FIT_FINAL_MODEL = f"""
{FINAL_EFFECTS}
SELECT 'mu' AS effect, CAST(NULL AS BIGINT) AS key, mu AS value FROM mu
UNION ALL SELECT 'week', CAST(week AS BIGINT), b_week FROM bw
UNION ALL SELECT 'year', CAST(year AS BIGINT), b_year FROM byr
UNION ALL SELECT 'item', item_id, b_item FROM bi
UNION ALL SELECT 'user', user_id, b_user FROM bu
"""

VALIDATION_FEATURES = f"""
SELECT user_id, item_id, rating, CAST(week - DATE '1970-01-01' AS INTEGER) AS week, year
FROM ({DERIVE_VALIDATION})
"""

ATTACH_EFFECTS = f"""
{FINAL_EFFECTS}
SELECT v.user_id, v.item_id, b_week, b_year, b_item, b_user
FROM ({VALIDATION_FEATURES}) v LEFT JOIN bw ON bw.week = v.week LEFT JOIN byr ON byr.year = v.year
LEFT JOIN bi ON bi.item_id = v.item_id LEFT JOIN bu ON bu.user_id = v.user_id
"""

PREDICT_RATINGS = f"""
{FINAL_EFFECTS}
SELECT v.user_id, v.item_id, v.rating, mu + b_week + b_year + b_item + b_user AS pred
FROM ({VALIDATION_FEATURES}) v CROSS JOIN mu LEFT JOIN bw ON bw.week = v.week LEFT JOIN byr ON byr.year = v.year
LEFT JOIN bi ON bi.item_id = v.item_id LEFT JOIN bu ON bu.user_id = v.user_id
"""

FINAL_EVALUATION = f"""
{FINAL_EFFECTS},
     v AS (SELECT user_id, item_id, rating, CAST(week - DATE '1970-01-01' AS INTEGER) AS week, year
           FROM ({PREPARE_FEATURES})),
     p AS (SELECT v.rating, mu + b_week + b_year + b_item + b_user AS pred
           FROM v CROSS JOIN mu LEFT JOIN bw ON bw.week = v.week LEFT JOIN byr ON byr.year = v.year
           LEFT JOIN bi ON bi.item_id = v.item_id LEFT JOIN bu ON bu.user_id = v.user_id)
SELECT count(*) AS n_validation, count(pred) AS n_scored,
       CASE WHEN count(pred) = count(*) THEN sqrt(avg(pow(rating - pred, 2))) END AS rmse
FROM p
"""

TOP_N_RECOMMENDATIONS = f"""
{FINAL_EFFECTS},
     items AS (SELECT c.item_id, b_item + b_year AS item_score
               FROM ({CATALOGUE}) c JOIN bi ON bi.item_id = c.item_id
               JOIN byr ON byr.year = {release_year_expr("c.title")}),
     latest AS (SELECT b_week FROM bw ORDER BY week DESC LIMIT 1),
     rated AS (SELECT DISTINCT user_id, item_id FROM ({DEV})),
     scored AS (
       SELECT bu.user_id, items.item_id, mu + latest.b_week + item_score + b_user AS score
       FROM bu CROSS JOIN items CROSS JOIN mu CROSS JOIN latest
       WHERE NOT EXISTS (SELECT 1 FROM rated WHERE rated.user_id = bu.user_id AND rated.item_id = items.item_id)
     ),
     ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS rank FROM scored)
SELECT user_id, CAST(rank AS INTEGER) AS rank, item_id, score FROM ranked WHERE rank <= 10
"""

TUNING_CURVES = f"""
{stages_until('lambda_curve')}
SELECT 'tune_lambda' AS stage, grid_idx, "lambda", CAST(NULL AS DOUBLE) AS span, CAST(NULL AS INTEGER) AS degree, rmse, is_best
FROM ({TUNE_LAMBDA})
UNION ALL SELECT 'tune_week_smoother', grid_idx, NULL, span, degree, rmse, is_best FROM week_curve
UNION ALL SELECT 'tune_year_smoother', grid_idx, NULL, span, degree, rmse, is_best FROM year_curve
UNION ALL SELECT 'retune_lambda', grid_idx, "lambda", NULL, NULL, rmse, is_best FROM lambda_curve
"""

# Items and users by floor(log2) of their number of development rows: the length of that number in binary, less one.
FINAL_ERROR_BREAKDOWN = f"""
WITH p AS ({PREDICT_RATINGS}),
     d AS ({DEV}),
     ni AS (SELECT item_id, length(ltrim(bin(count(*)), '0')) - 1 AS segment FROM d GROUP BY item_id),
     nu AS (SELECT user_id, length(ltrim(bin(count(*)), '0')) - 1 AS segment FROM d GROUP BY user_id),
     s AS (SELECT 'rating' AS dimension, rating AS segment, rating - pred AS error FROM p
           UNION ALL SELECT 'item', ni.segment, rating - pred FROM p JOIN ni USING (item_id)
           UNION ALL SELECT 'user', nu.segment, rating - pred FROM p JOIN nu USING (user_id))
SELECT dimension, segment, count(*) AS n_rows, count(error) AS n_scored, avg(error) AS bias, sqrt(avg(error * error)) AS rmse
FROM s GROUP BY dimension, segment
"""
