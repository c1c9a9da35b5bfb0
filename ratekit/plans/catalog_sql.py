"""Reference SQL (DuckDB dialect) for the feature and rating-log jobs."""

from __future__ import annotations

from ratekit.plans.model_sql import PREPARED_SQL, rating_year_sql, release_year_sql

RELEASE_YEAR_SQL = f"SELECT item_id, title, {release_year_sql('title')} AS year_release FROM films"
RATING_YEAR_SQL = f"SELECT rating_id, rated_at, {rating_year_sql('rated_at')} AS year_eval FROM rating_events"
ENRICHED_SQL = ("SELECT r.rating_id, r.user_id, r.item_id, r.rating, r.rated_at, f.title, f.genres "
                "FROM rating_events r LEFT JOIN films f ON r.item_id = f.item_id")
PREPARED_RATINGS_SQL = PREPARED_SQL
DEDUPED_SQL = "SELECT DISTINCT rating_id, user_id, item_id, rating, rated_at, loaded_at FROM rating_events"
LATEST_SQL = """
WITH d AS (SELECT DISTINCT rating_id, user_id, item_id, rating, rated_at FROM rating_events)
SELECT user_id, item_id, rating_id, rating, rated_at, n_versions FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_at DESC, rating_id DESC) AS rn,
         count(*) OVER (PARTITION BY user_id, item_id) AS n_versions
  FROM d)
WHERE rn = 1"""
ORPHANS_SQL = """
SELECT item_id, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
       min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM rating_events r WHERE NOT EXISTS (SELECT 1 FROM films f WHERE f.item_id = r.item_id)
GROUP BY item_id"""
LATE_ARRIVALS_SQL = """
SELECT CAST(timezone('UTC', loaded_at) AS DATE) AS day, count(*) AS n_rows,
       count_if(epoch_us(loaded_at) - rated_at * 1000000 > 86400000000) AS n_late,
       max(CAST(floor((epoch_us(loaded_at) - rated_at * 1000000) / 1000000.0) AS BIGINT)) AS max_delay_s
FROM rating_events GROUP BY 1"""
ITEM_STREAM_STATS_SQL = """
SELECT item_id, count(*) AS n, avg(rating) AS mean_rating
FROM (SELECT DISTINCT rating_id, item_id, rating FROM rating_events) GROUP BY item_id"""
DAILY_STREAM_STATS_SQL = """
SELECT DATE '1970-01-01' + CAST(floor(rated_at / 86400) AS INTEGER) AS day, count(*) AS n,
       avg(rating) AS mean_rating,
       count_if(epoch_us(loaded_at) - rated_at * 1000000 > 86400000000) AS n_late
FROM (SELECT DISTINCT rating_id, rating, rated_at, loaded_at FROM rating_events) GROUP BY 1"""
