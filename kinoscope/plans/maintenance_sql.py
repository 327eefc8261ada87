"""Reference SQL (DuckDB dialect) for merging delivered ratings and refreshing effects.

Each constant states, over the tables ``ratings``, ``movies`` and
``rating_lines``, the rows the job of the same name in ``maintenance``
returns.
"""

from kinoscope.plans.ingest_sql import ACCEPTED_RATING_LINES, release_year_expr
from kinoscope.plans.preparation_sql import CATALOGUE, CLEAN_RATINGS, week_expr
from kinoscope.plans.tuning_sql import FINAL_EFFECTS

LAMBDA = 5.0

# Latest row per (user, item): greatest ts, then a line over a table row, then the larger line_id.
UPSERT_RATING_BATCHES = f"""
SELECT user_id, item_id, rating, ts, source, line_id
FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, item_id
                               ORDER BY ts DESC, source = 'line' DESC, coalesce(line_id, -1) DESC) AS pick
  FROM (
    SELECT user_id, item_id, rating, ts, 'table' AS source, CAST(NULL AS BIGINT) AS line_id FROM ({CLEAN_RATINGS})
    UNION ALL
    SELECT user_id, item_id, rating, ts, 'line', line_id FROM ({ACCEPTED_RATING_LINES})
  )
)
WHERE pick = 1
"""

REFRESH_EFFECTS_INCREMENTAL = f"""
WITH r AS ({UPSERT_RATING_BATCHES}),
     mu AS (SELECT avg(rating) AS mu FROM r),
     bi AS (SELECT item_id, count(*) AS n, sum(rating - mu) / (count(*) + {LAMBDA}) AS b_item
            FROM r, mu GROUP BY item_id),
     bu AS (SELECT user_id, count(*) AS n, sum(rating - mu - b_item) / (count(*) + {LAMBDA}) AS b_user
            FROM r JOIN bi ON r.item_id = bi.item_id, mu GROUP BY user_id)
SELECT 'item' AS kind, item_id AS id, n, b_item AS effect FROM bi
UNION ALL
SELECT 'user', user_id, n, b_user FROM bu
"""

# Each accepted line scored by the final model of the staged search.
SCORE_NEW_RATINGS = f"""
{FINAL_EFFECTS},
     lines AS (
       SELECT a.batch, a.user_id, a.item_id, a.rating,
              CAST({week_expr("a.ts")} - DATE '1970-01-01' AS INTEGER) AS week, {release_year_expr("c.title")} AS year
       FROM ({ACCEPTED_RATING_LINES}) a LEFT JOIN ({CATALOGUE}) c ON c.item_id = a.item_id
     ),
     p AS (SELECT l.batch, l.rating, mu + b_week + b_year + b_item + b_user AS pred
           FROM lines l CROSS JOIN mu LEFT JOIN bw ON bw.week = l.week LEFT JOIN byr ON byr.year = l.year
           LEFT JOIN bi ON bi.item_id = l.item_id LEFT JOIN bu ON bu.user_id = l.user_id)
SELECT batch, count(*) AS n_lines, count(pred) AS n_scored, sqrt(avg(pow(rating - pred, 2))) AS rmse
FROM p GROUP BY batch
"""
