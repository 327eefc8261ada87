"""Reference SQL (DuckDB dialect) for cleaning, features and the study's splits.

Each constant states, over the tables ``ratings`` and ``movies``, the rows
the job of the same name in ``preparation`` returns. The splits are written
with one window per stratum, the plain single-node form of the bucketed rank
the library computes.
"""

from kinoscope.plans.ingest_sql import release_year_expr

HALF_STARS = "(0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)"

# One current, valid rating per (user, item): greatest ts, then greatest rating.
CLEAN_RATINGS = f"""
SELECT user_id, item_id, rating, ts
FROM (
  SELECT user_id, item_id, rating, ts,
         row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts DESC, rating DESC) AS pick
  FROM ratings
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND ts IS NOT NULL AND rating IN {HALF_STARS}
)
WHERE pick = 1
"""

CATALOGUE = "SELECT DISTINCT item_id, title, genres FROM movies"

ENRICH_RATINGS = f"""
SELECT c.user_id, c.item_id, c.rating, c.ts, m.title, m.genres
FROM ({CLEAN_RATINGS}) c LEFT JOIN ({CATALOGUE}) m ON c.item_id = m.item_id
"""


def week_expr(ts: str) -> str:
    """Date of the Sunday 00:00 UTC nearest to ``ts`` epoch seconds; Wednesday noon rounds up."""
    return f"CAST(DATE '1970-01-01' + CAST(3 + 7 * floor(({ts} + 43200) / 604800) AS INTEGER) AS DATE)"


EPOCH_TO_TIMESTAMP = f"""
SELECT user_id, item_id, ts, to_timestamp(ts) AS rated_at FROM ({CLEAN_RATINGS})
"""

ROUND_TO_WEEK = f"""
SELECT user_id, item_id, ts, {week_expr("ts")} AS week FROM ({CLEAN_RATINGS})
"""

DATE_TO_DAYS = f"""
SELECT DISTINCT week, CAST(week - DATE '1970-01-01' AS INTEGER) AS days FROM ({ROUND_TO_WEEK})
"""

RELEASE_YEAR = f"""
SELECT item_id, title, {release_year_expr("title")} AS year FROM ({CATALOGUE})
"""

DERIVE_COLUMNS = f"""
SELECT user_id, item_id, rating, genres, {week_expr("ts")} AS week, {release_year_expr("title")} AS year
FROM ({ENRICH_RATINGS})
"""

PROJECT_COLUMNS = f"""
SELECT user_id, item_id, week, year, rating FROM ({DERIVE_COLUMNS})
"""


def strata(source: str) -> str:
    """``source`` rows with their stratum: interior quartile breaks strictly below the rating."""
    return f"""
SELECT s.*, CAST(len(list_filter(list_slice(b, 2, len(b) - 1), lambda x: x < s.rating)) AS INTEGER) AS stratum
FROM ({source}) s,
     (SELECT list_sort(list_distinct(quantile_cont(rating, [0.0, 0.25, 0.5, 0.75, 1.0]))) AS b FROM ({source}))
"""


def ranked(source: str, seed: int) -> str:
    """Strata, the MD5 rank within the stratum and the stratum size."""
    return f"""
SELECT *,
       row_number() OVER (PARTITION BY stratum
                          ORDER BY md5(concat_ws(':', '{seed}', user_id, item_id)), user_id, item_id) AS rank,
       count(*) OVER (PARTITION BY stratum) AS n_stratum
FROM ({strata(source)})
"""


def drawn(source: str, seed: int, share: str) -> str:
    """``share`` is a decimal literal, so ceil(n * share) is exact."""
    return f"SELECT *, rank <= ceil(n_stratum * {share}) AS drawn FROM ({ranked(source, seed)})"


QUANTILE_STRATA = f"""
SELECT stratum, min(rating) AS lo, max(rating) AS hi, count(*) AS n
FROM ({strata(ENRICH_RATINGS)}) GROUP BY stratum
"""

STRATIFIED_SPLIT = f"""
SELECT user_id, item_id, stratum, rank, drawn FROM ({drawn(ENRICH_RATINGS, 7, "0.25")})
"""

ENRICHED_COLUMNS = "user_id, item_id, rating, ts, title, genres"

HOLDOUT_WITH_RETURN = f"""
WITH d AS ({drawn(ENRICH_RATINGS, 1, "0.1")}),
     kept AS (SELECT * FROM d WHERE NOT drawn)
SELECT {ENRICHED_COLUMNS},
       CASE WHEN drawn AND item_id IN (SELECT item_id FROM kept) AND user_id IN (SELECT user_id FROM kept)
            THEN 'validation' ELSE 'dev' END AS split,
       drawn
FROM d
"""

DEV = f"SELECT {ENRICHED_COLUMNS} FROM ({HOLDOUT_WITH_RETURN}) WHERE split = 'dev'"
VALIDATION = f"SELECT {ENRICHED_COLUMNS} FROM ({HOLDOUT_WITH_RETURN}) WHERE split = 'validation'"

UNCOVERED_ROWS = f"""
SELECT {ENRICHED_COLUMNS} FROM ({HOLDOUT_WITH_RETURN}) WHERE drawn AND split = 'dev'
"""

APPEND_ROWS = f"""
SELECT {ENRICHED_COLUMNS}, false AS returned FROM ({HOLDOUT_WITH_RETURN}) WHERE NOT drawn
UNION ALL
SELECT {ENRICHED_COLUMNS}, true AS returned FROM ({UNCOVERED_ROWS})
"""

TABLE_SHAPE = f"""
SELECT s.split, CAST(coalesce(c.n, 0) AS BIGINT) AS n_rows, CAST(6 AS INTEGER) AS n_columns
FROM (VALUES ('dev'), ('validation')) s(split)
LEFT JOIN (SELECT split, count(*) AS n FROM ({HOLDOUT_WITH_RETURN}) GROUP BY split) c ON s.split = c.split
"""

PREVIEW = f"SELECT * FROM ({DEV}) ORDER BY user_id, item_id LIMIT 6"

# Train and test of dev before the coverage drop.
DEV_DRAWN = drawn(DEV, 1994, "0.2")

HOLDOUT_WITH_DROP = f"""
WITH d AS ({DEV_DRAWN}),
     train AS (SELECT * FROM d WHERE NOT drawn)
SELECT user_id, item_id, rating, ts, CASE WHEN drawn THEN 'test' ELSE 'train' END AS split
FROM d
WHERE NOT drawn
   OR (item_id IN (SELECT item_id FROM train) AND user_id IN (SELECT user_id FROM train))
"""

DEV_FOLDS = f"""
SELECT {ENRICHED_COLUMNS}, CAST((rank - 1) % 5 + 1 AS INTEGER) AS fold FROM ({ranked(DEV, 1994)})
"""

STRATIFIED_FOLDS = f"SELECT user_id, item_id, rating, fold FROM ({DEV_FOLDS})"

COVERED_FOLDS = f"""
WITH f AS (
  SELECT user_id, item_id, fold, {week_expr("ts")} AS week, {release_year_expr("title")} AS year
  FROM ({DEV_FOLDS})
)
SELECT user_id, item_id, fold, week, year,
       EXISTS (SELECT 1 FROM f o WHERE o.item_id = f.item_id AND o.fold <> f.fold)
       AND EXISTS (SELECT 1 FROM f o WHERE o.user_id = f.user_id AND o.fold <> f.fold)
       AND EXISTS (SELECT 1 FROM f o WHERE o.week = f.week AND o.fold <> f.fold)
       AND EXISTS (SELECT 1 FROM f o WHERE o.year = f.year AND o.fold <> f.fold) AS covered
FROM f
"""

# Every stratum with every fold, folds without rows included.
FOLD_SIZES = f"""
WITH f AS (SELECT stratum, user_id, item_id, CAST((rank - 1) % 5 + 1 AS INTEGER) AS fold FROM ({ranked(DEV, 1994)}))
SELECT s.stratum, CAST(k.fold AS INTEGER) AS fold, count(f.user_id) AS n_rows, count(*) FILTER (WHERE c.covered) AS n_covered
FROM (SELECT DISTINCT stratum FROM f) s CROSS JOIN range(1, 6) k(fold)
LEFT JOIN f ON f.stratum = s.stratum AND f.fold = k.fold
LEFT JOIN ({COVERED_FOLDS}) c ON c.user_id = f.user_id AND c.item_id = f.item_id
GROUP BY s.stratum, k.fold
"""

SELECT_PARTITION = f"""
SELECT user_id, item_id, rating, CASE WHEN fold = 3 THEN 'test' ELSE 'train' END AS side FROM ({DEV_FOLDS})
"""

COVERAGE_FILTER = f"""
WITH d AS (
  SELECT user_id, item_id, rating, drawn, {week_expr("ts")} AS week, {release_year_expr("title")} AS year
  FROM ({DEV_DRAWN})
),
     train AS (SELECT * FROM d WHERE NOT drawn)
SELECT user_id, item_id, rating, week, year
FROM d
WHERE drawn
  AND item_id IN (SELECT item_id FROM train) AND user_id IN (SELECT user_id FROM train)
  AND week IN (SELECT week FROM train) AND year IN (SELECT year FROM train)
"""


def _features(side: str) -> str:
    return f"""
SELECT user_id, item_id, rating, {week_expr("ts")} AS week, {release_year_expr("title")} AS year FROM ({side})
"""


PREPARE_FEATURES = f"""
WITH dev AS ({_features(DEV)}), val AS ({_features(VALIDATION)})
SELECT * FROM val
WHERE week IN (SELECT week FROM dev) AND year IN (SELECT year FROM dev)
"""

BUILD_DEV_VALIDATION = f"""
SELECT s.split, CAST(coalesce(n_rows, 0) AS BIGINT) AS n_rows, CAST(coalesce(n_users, 0) AS BIGINT) AS n_users,
       CAST(coalesce(n_items, 0) AS BIGINT) AS n_items, mean_rating
FROM (VALUES ('dev'), ('validation')) s(split)
LEFT JOIN (
  SELECT split, count(*) AS n_rows, count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items,
         avg(rating) AS mean_rating
  FROM ({HOLDOUT_WITH_RETURN}) GROUP BY split
) c ON s.split = c.split
"""

CLEANING_REPORT = f"""
WITH t AS (
  SELECT user_id, item_id,
         CASE WHEN user_id IS NULL OR item_id IS NULL THEN 'null key'
              WHEN ts IS NULL THEN 'null ts'
              WHEN rating IS NULL OR rating NOT IN {HALF_STARS} THEN 'bad rating' END AS reason
  FROM ratings
)
SELECT reason, count(*) AS n FROM t WHERE reason IS NOT NULL GROUP BY reason
UNION ALL
SELECT 'superseded', (SELECT count(*) FROM t WHERE reason IS NULL)
                     - (SELECT count(*) FROM (SELECT DISTINCT user_id, item_id FROM t WHERE reason IS NULL))
"""
