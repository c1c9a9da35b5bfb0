"""Reference SQL (DuckDB dialect) for the feature jobs, as plain self-joins that fit small tables only."""

RATING_FEATURES_SQL = """
WITH r AS (SELECT DISTINCT rating_id, user_id, item_id, rating, rated_at * 1000000 AS asked, epoch_us(loaded_at) AS arrived FROM rating_events),
u AS (SELECT a.rating_id, count(*) AS n, avg(b.rating) AS mean FROM r a JOIN r b
      ON a.user_id = b.user_id AND b.arrived < a.asked AND a.rating_id <> b.rating_id GROUP BY 1),
i AS (SELECT a.rating_id, count(*) AS n, avg(b.rating) AS mean FROM r a JOIN r b
      ON a.item_id = b.item_id AND b.arrived < a.asked AND a.rating_id <> b.rating_id GROUP BY 1)
SELECT r.rating_id, r.user_id, r.item_id, r.rating, coalesce(u.n, 0) AS user_n, u.mean AS user_mean, coalesce(i.n, 0) AS item_n, i.mean AS item_mean
FROM r LEFT JOIN u USING (rating_id) LEFT JOIN i USING (rating_id)
"""
