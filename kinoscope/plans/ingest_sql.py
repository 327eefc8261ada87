"""Reference SQL (DuckDB dialect) for the ingestion jobs.

Each constant states, over the tables ``rating_lines`` and ``movie_lines``,
the rows the job of the same name in ``ingest`` returns. Tests run them in
DuckDB and compare. They are plain single-node SQL and are not used to
compute anything in the library.
"""

# One trailing carriage return removed, split at every '::', spaces trimmed.
RATING_FIELDS = r"""
SELECT line_id, batch, arrived_at, line,
       list_transform(string_split(regexp_replace(line, '\r$', ''), '::'), lambda x: trim(x)) AS f
FROM rating_lines
"""

CAST_RATING_FIELDS = f"""
SELECT line_id, batch, arrived_at, line,
       CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS user_id,
       CASE WHEN regexp_full_match(f[2], '-?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS item_id,
       CASE WHEN regexp_full_match(f[3], '-?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST(f[3] AS DOUBLE) END AS rating,
       CASE WHEN regexp_full_match(f[4], '-?[0-9]+') THEN TRY_CAST(f[4] AS BIGINT) END AS ts,
       CAST(len(f) AS INTEGER) AS n_fields
FROM ({RATING_FIELDS})
"""

REPLACE_DELIMITER = """
SELECT line_id, replace(line, '::', chr(9)) AS tabbed FROM rating_lines
"""

CAST_COLUMNS = f"""
SELECT line_id, user_id, item_id, rating, ts, n_fields FROM ({CAST_RATING_FIELDS})
"""

PARSED_RATING_LINES = f"""
SELECT line_id, batch, arrived_at, line, user_id, item_id, rating, ts
FROM ({CAST_RATING_FIELDS})
WHERE n_fields = 4 AND user_id IS NOT NULL AND item_id IS NOT NULL
  AND rating IS NOT NULL AND ts IS NOT NULL
"""

READ_RATINGS = f"""
SELECT line_id, batch, user_id, item_id, rating, ts FROM ({PARSED_RATING_LINES})
"""

# Accepted: parses, a half star, ts from 1995-01-01 to arrival; first copy of each text.
ACCEPTED_RATING_LINES = f"""
SELECT line_id, batch, user_id, item_id, rating, ts, arrived_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY line ORDER BY line_id) AS copy_no
  FROM ({PARSED_RATING_LINES})
  WHERE rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
    AND ts >= 788918400 AND ts <= floor(epoch(arrived_at))
)
WHERE copy_no = 1
"""

INGEST_RATING_LINES = ACCEPTED_RATING_LINES

LATE_LINES_PER_BATCH = f"""
SELECT batch, count(*) AS n_lines,
       count(*) FILTER (WHERE lag > 604800) AS n_late,
       max(lag) / 86400 AS max_lag_days
FROM (SELECT batch, CAST(floor(epoch(arrived_at)) AS BIGINT) - ts AS lag FROM ({ACCEPTED_RATING_LINES}))
GROUP BY batch
"""

# The line split at its first two '::' into three parts, short lines padded with ''.
def _split_three(text: str) -> str:
    return f"""
SELECT line_id, raw,
       CASE WHEN i1 = 0 THEN raw ELSE substr(raw, 1, i1 - 1) END AS p1,
       CASE WHEN i1 = 0 THEN '' WHEN i2 = 0 THEN rest ELSE substr(rest, 1, i2 - 1) END AS p2,
       CASE WHEN i1 = 0 OR i2 = 0 THEN '' ELSE substr(rest, i2 + 2) END AS p3
FROM (
  SELECT line_id, raw, i1, rest, CASE WHEN i1 = 0 THEN 0 ELSE instr(rest, '::') END AS i2
  FROM (
    SELECT line_id, raw, instr(raw, '::') AS i1,
           CASE WHEN instr(raw, '::') = 0 THEN '' ELSE substr(raw, instr(raw, '::') + 2) END AS rest
    FROM (SELECT line_id, {text} AS raw FROM movie_lines)
  )
)
"""


SPLIT_FIXED = f"""
SELECT line_id, CAST(part AS INTEGER) AS part, value
FROM (
  SELECT line_id, 1 AS part, p1 AS value FROM ({_split_three("line")})
  UNION ALL SELECT line_id, 2, p2 FROM ({_split_three("line")})
  UNION ALL SELECT line_id, 3, p3 FROM ({_split_three("line")})
)
"""

READ_ITEMS = f"""
SELECT line_id,
       CASE WHEN regexp_full_match(p1, '-?[0-9]+') THEN TRY_CAST(p1 AS BIGINT) END AS item_id,
       p2 AS title, p3 AS genres
FROM ({_split_three(r"regexp_replace(line, '\r$', '')")})
"""

# Four digits in parentheses that end the title, after a whitespace character.
RELEASE_YEAR_EXPR = r"TRY_CAST(NULLIF(regexp_extract({title}, '\s\(([0-9]{{4}})\)$', 1), '') AS INTEGER)"


def release_year_expr(title: str) -> str:
    return RELEASE_YEAR_EXPR.format(title=title)


INGEST_CATALOGUE_LINES = f"""
SELECT item_id, title, genres, {release_year_expr("title")} AS year
FROM (
  SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY line_id) AS pick
  FROM ({READ_ITEMS})
  WHERE item_id IS NOT NULL AND title <> ''
)
WHERE pick = 1
"""

CATALOGUE_REPORT = f"""
WITH c AS (
  SELECT CASE WHEN item_id IS NULL THEN 'id' WHEN title = '' THEN 'title'
              WHEN row_number() OVER (PARTITION BY item_id, title = '' ORDER BY line_id) = 1 THEN 'accepted'
              ELSE 'repeated' END AS outcome
  FROM ({READ_ITEMS})
)
SELECT o.outcome, count(c.outcome) AS n
FROM (VALUES ('accepted'), ('id'), ('title'), ('repeated')) o(outcome) LEFT JOIN c ON c.outcome = o.outcome
GROUP BY o.outcome
"""

UPSERT_CATALOGUE = f"""
SELECT item_id, title, genres, {release_year_expr("title")} AS year,
       CASE WHEN NOT known THEN 'new' WHEN NOT delivered THEN 'kept'
            WHEN title = old_title AND genres IS NOT DISTINCT FROM old_genres THEN 'same' ELSE 'changed' END AS status
FROM (
  SELECT coalesce(m.item_id, d.item_id) AS item_id, coalesce(d.title, m.title) AS title,
         CASE WHEN m.item_id IS NULL OR d.genres <> '' THEN d.genres ELSE m.genres END AS genres,
         m.title AS old_title, m.genres AS old_genres, m.item_id IS NOT NULL AS known, d.item_id IS NOT NULL AS delivered
  FROM (SELECT DISTINCT item_id, title, genres FROM movies) m
  FULL JOIN ({INGEST_CATALOGUE_LINES}) d ON d.item_id = m.item_id
)
"""
