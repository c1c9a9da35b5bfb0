"""Reference SQL (DuckDB dialect) for the feed parsing, validation and load jobs."""

from __future__ import annotations

from ratekit.plans.model_sql import report_sql, split_ctes

_CLEAN = "regexp_replace(regexp_replace(line, '^\\x{FEFF}', ''), '\\r$', '')"

_RATING_FIELDS = f"""
rl AS (
  SELECT line, regexp_replace(replace({_CLEAN}, '::', chr(9)), '^[ \\t]+|[ \\t]+$', '', 'g') AS t FROM rating_lines
),
rf AS (SELECT line, string_split_regex(t, '[ \\t]+') AS f FROM rl WHERE t <> ''),
rp AS (
  SELECT line, len(f) AS n_fields,
         CASE WHEN len(f) = 4 AND regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS user_id,
         CASE WHEN len(f) = 4 AND regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS item_id,
         CASE WHEN len(f) = 4 AND regexp_full_match(f[3], '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
              THEN TRY_CAST(f[3] AS DOUBLE) END AS rating,
         CASE WHEN len(f) = 4 AND regexp_full_match(f[4], '[+-]?[0-9]+(\\.0*)?')
              THEN TRY_CAST(regexp_extract(f[4], '^([+-]?[0-9]+)', 1) AS BIGINT) END AS rated_at
  FROM rf
),
rv AS (
  SELECT line, user_id, item_id, rating, rated_at,
         CASE WHEN n_fields <> 4 THEN 'fields'
              WHEN user_id IS NULL THEN 'user_id'
              WHEN item_id IS NULL THEN 'item_id'
              WHEN rating IS NULL OR rating NOT IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0) THEN 'rating'
              WHEN rated_at IS NULL OR rated_at NOT BETWEEN 0 AND 4102444799 THEN 'rated_at' END AS reason
  FROM rp
)"""

_FILM_FIELDS = f"""
fl AS (SELECT {_CLEAN} AS l FROM film_lines),
f1 AS (SELECT l, strpos(l, '::') AS p1 FROM fl),
f2 AS (
  SELECT CASE WHEN p1 = 0 THEN l ELSE substr(l, 1, p1 - 1) END AS id_text,
         CASE WHEN p1 = 0 THEN NULL ELSE substr(l, p1 + 2) END AS rest FROM f1
),
f3 AS (SELECT id_text, rest, CASE WHEN rest IS NULL THEN 0 ELSE strpos(rest, '::') END AS p2 FROM f2),
fp AS (
  SELECT CASE WHEN regexp_full_match(trim(id_text, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_text, ' ') AS BIGINT) END
           AS item_id,
         CASE WHEN rest IS NULL THEN '' WHEN p2 = 0 THEN rest ELSE substr(rest, 1, p2 - 1) END AS title,
         CASE WHEN rest IS NULL OR p2 = 0 THEN '' ELSE substr(rest, p2 + 2) END AS genres
  FROM f3
),
fv AS (
  SELECT item_id, title, genres,
         CASE WHEN item_id IS NULL THEN 'item_id'
              WHEN count(DISTINCT (title, genres)) OVER (PARTITION BY item_id) > 1 THEN 'conflict'
              WHEN row_number() OVER (PARTITION BY item_id ORDER BY title, genres) > 1 THEN 'repeat' END AS reason
  FROM fp
)"""

SCAN_RATINGS_SQL = "WITH " + _RATING_FIELDS + "\nSELECT line, user_id, item_id, rating, rated_at FROM rp"
VALIDATE_RATINGS_SQL = "WITH " + _RATING_FIELDS + "\nSELECT * FROM rv"
SCAN_ITEMS_SQL = "WITH " + _FILM_FIELDS + "\nSELECT item_id, title, genres FROM fp"
VALIDATE_FILMS_SQL = "WITH " + _FILM_FIELDS + "\nSELECT * FROM fv"

_LOADED_COLUMNS = "user_id, item_id, rating, rated_at, genres, year_release, year_eval"
LOAD_CTES = _RATING_FIELDS + "," + _FILM_FIELDS + """,
lp AS (
  SELECT r.user_id, r.item_id, r.rating, r.rated_at, c.genres,
         CASE WHEN regexp_full_match(trim(CASE WHEN length(c.title) >= 5 THEN substr(c.title, length(c.title) - 4, 4)
                   ELSE substr(c.title, 1, length(c.title) - 1) END, ' '), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(CASE WHEN length(c.title) >= 5 THEN substr(c.title, length(c.title) - 4, 4)
                   ELSE substr(c.title, 1, length(c.title) - 1) END, ' ') AS INTEGER) END AS year_release,
         CAST(year(DATE '1970-01-01' + CAST(floor(r.rated_at / 86400) AS INTEGER)) AS INTEGER) AS year_eval
  FROM (SELECT * FROM rv WHERE reason IS NULL) r
  LEFT JOIN (SELECT * FROM fv WHERE reason IS NULL) c ON r.item_id = c.item_id
),""" + split_ctes("lp", _LOADED_COLUMNS,
                   "md5('1|' || CAST(user_id AS VARCHAR) || '|' || CAST(item_id AS VARCHAR) || '|' || "
                   "CAST(rated_at AS VARCHAR))", "user_id, item_id, rated_at, rating")

LOAD_AND_SPLIT_SQL = ("WITH " + LOAD_CTES +
                      "\nSELECT user_id, item_id, rating, genres, year_release, year_eval, split FROM final")

RATING_REPORT_RUN_SQL = report_sql(LOAD_CTES)
