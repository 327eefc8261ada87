"""Reference SQL (DuckDB dialect) for the profiling jobs.

Each constant states, over the tables ``ratings`` and ``movies``, the rows
the job of the same name in ``profiling`` returns.
"""

from kinoscope.plans.ingest_sql import release_year_expr
from kinoscope.plans.preparation_sql import CLEAN_RATINGS, DEV, ENRICH_RATINGS, week_expr

DISTINCT_COUNTS = """
SELECT count(*) AS n_rows,
       count(DISTINCT user_id) + CASE WHEN count(*) FILTER (WHERE user_id IS NULL) > 0 THEN 1 ELSE 0 END AS n_users,
       count(DISTINCT item_id) + CASE WHEN count(*) FILTER (WHERE item_id IS NULL) > 0 THEN 1 ELSE 0 END AS n_items
FROM ratings
"""

RATING_DISTRIBUTION = f"""
SELECT rating, count(*) AS n, count(*) / (SELECT count(*) FROM ({CLEAN_RATINGS})) AS share
FROM ({CLEAN_RATINGS}) GROUP BY rating
"""

GLOBAL_MEAN = f"""
SELECT count(*) AS n, avg(rating) AS mu, round_even(avg(rating), 2) AS mu_2dp FROM ({CLEAN_RATINGS})
"""

ITEM_MEANS = f"""
SELECT item_id, count(*) AS n, avg(rating) AS mean_rating FROM ({CLEAN_RATINGS}) GROUP BY item_id
"""

USER_MEANS = f"""
SELECT user_id, count(*) AS n, avg(rating) AS mean_rating FROM ({CLEAN_RATINGS}) GROUP BY user_id
"""

ROUND_HALF_EVEN = f"""
SELECT item_id, mean_rating, round_even(mean_rating, 2) AS mean_2dp FROM ({ITEM_MEANS})
"""

MEAN_OF_MEANS = f"""
SELECT level, count(*) AS n_groups, avg(mean_rating) AS mean_of_means,
       round_even(avg(mean_rating), 2) AS mean_2dp
FROM (SELECT 'item' AS level, mean_rating FROM ({ITEM_MEANS})
      UNION ALL SELECT 'user', mean_rating FROM ({USER_MEANS}))
GROUP BY level
"""

# Thirty bins centred on multiples of (max - min) / 29, closed on the right.
MEAN_HISTOGRAM = f"""
WITH v AS (
  SELECT 'item' AS level, mean_rating AS x FROM ({ITEM_MEANS})
  UNION ALL SELECT 'user', mean_rating FROM ({USER_MEANS})
),
s AS (SELECT level, min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 29 AS width FROM v GROUP BY level),
b AS (
  SELECT v.level, CAST(CASE WHEN width > 0 THEN ceil(x / width - 0.5) ELSE 0 END AS BIGINT) AS bin
  FROM v JOIN s ON v.level = s.level
),
frame AS (
  SELECT level, lo, width,
         unnest(range(CAST(CASE WHEN width > 0 THEN ceil(lo / width - 0.5) ELSE 0 END AS BIGINT),
                      CAST(CASE WHEN width > 0 THEN ceil(hi / width - 0.5) ELSE 0 END AS BIGINT) + 1)) AS bin
  FROM s
)
SELECT f.level, f.bin, CASE WHEN width > 0 THEN f.bin * width ELSE lo END AS center,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM frame f LEFT JOIN (SELECT level, bin, count(*) AS n FROM b GROUP BY level, bin) c
  ON f.level = c.level AND f.bin = c.bin
"""

WEEKLY = f"SELECT user_id, rating, {week_expr('ts')} AS week FROM ({CLEAN_RATINGS})"

WEEKLY_MEAN = f"""
SELECT week, count(*) AS n, avg(rating) AS mean_rating, (SELECT avg(rating) FROM ({CLEAN_RATINGS})) AS mu
FROM ({WEEKLY}) GROUP BY week
"""

WEEKLY_COUNT = f"SELECT week, count(*) AS n FROM ({WEEKLY}) GROUP BY week"

YEARLY = f"SELECT rating, {release_year_expr('title')} AS year FROM ({ENRICH_RATINGS})"

YEARLY_MEAN = f"""
SELECT year, count(*) AS n, avg(rating) AS mean_rating, (SELECT avg(rating) FROM ({ENRICH_RATINGS})) AS mu
FROM ({YEARLY}) WHERE year IS NOT NULL GROUP BY year
"""

YEARLY_COUNT = f"SELECT year, count(*) AS n FROM ({YEARLY}) GROUP BY year"

TOP_ITEMS_BY_COUNT = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, item_id) AS INTEGER) AS rank, item_id, n, mean_rating, title
FROM (
  SELECT item_id, count(*) AS n, avg(rating) AS mean_rating, min(title) AS title
  FROM ({ENRICH_RATINGS}) GROUP BY item_id
)
ORDER BY n DESC, item_id LIMIT 20
"""

RESIDUAL_MATH = f"""
WITH c AS ({CLEAN_RATINGS}),
     im AS (SELECT item_id, avg(rating) AS item_mean FROM c GROUP BY item_id)
SELECT c.user_id, c.item_id, c.rating - im.item_mean AS residual, pow(c.rating - im.item_mean, 2) AS squared,
       sqrt(pow(c.rating - (SELECT avg(rating) FROM c), 2)) AS abs_dev
FROM c JOIN im ON c.item_id = im.item_id
"""

PROFILE_RATINGS = f"""
WITH d AS (
  SELECT user_id, item_id, rating, {week_expr('ts')} AS week, {release_year_expr('title')} AS year FROM ({DEV})
)
SELECT count(*) AS n_rows, count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items,
       avg(rating) AS mu,
       (SELECT avg(m) FROM (SELECT avg(rating) AS m FROM d GROUP BY item_id)) AS item_mean_of_means,
       (SELECT avg(m) FROM (SELECT avg(rating) AS m FROM d GROUP BY user_id)) AS user_mean_of_means,
       count(DISTINCT week) AS n_weeks, count(DISTINCT year) AS n_years,
       count(*) FILTER (WHERE year IS NULL) AS n_null_year
FROM d
"""
