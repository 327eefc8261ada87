"""Reference SQL (DuckDB dialect) of the streaming jobs' final results over ``rating_lines``."""

from kinoscope.plans.ingest_sql import ACCEPTED_RATING_LINES
from kinoscope.plans.preparation_sql import week_expr

STREAM_RATING_LINES = ACCEPTED_RATING_LINES

STREAM_WEEKLY_COUNTS = f"""
SELECT {week_expr("ts")} AS week, count(*) AS n_lines,
       count(*) FILTER (WHERE CAST(floor(epoch(arrived_at)) AS BIGINT) - ts > 604800) AS n_late,
       avg(rating) AS mean_rating
FROM ({ACCEPTED_RATING_LINES})
GROUP BY week
"""
