"""Reference SQL (DuckDB dialect) for the profiling jobs, over the coverage split."""

from __future__ import annotations

from ratekit.plans.model_sql import SPLIT_CTES


def counts_sql(key: str) -> str:
    return "WITH " + SPLIT_CTES + f"\nSELECT {key}, count(*) AS n FROM train GROUP BY {key}"


def top_sql(key: str, k: int = 5) -> str:
    return "WITH " + SPLIT_CTES + f"""
SELECT CAST(rank AS INTEGER) AS rank, {key}, count FROM (
  SELECT {key}, count, row_number() OVER (ORDER BY count DESC, {key} ASC NULLS LAST) AS rank
  FROM (SELECT {key}, count(*) AS count FROM train GROUP BY {key}))
WHERE rank <= {k}"""


def histogram_sql(values: str, bins: int = 30) -> str:
    """``values`` is a SELECT giving one column ``x`` over the split CTEs."""
    return "WITH " + SPLIT_CTES + f""",
vals AS (SELECT CAST(x AS DOUBLE) AS x FROM ({values}) WHERE x IS NOT NULL),
ext AS (SELECT min(x) AS lo, max(x) AS hi FROM vals),
par AS (SELECT lo, CASE WHEN hi = lo THEN 0.1 ELSE (hi - lo) / {bins - 1} END AS w FROM ext),
par2 AS (SELECT w, w / 2 + floor((lo - w / 2) / w) * w AS origin FROM par),
b AS (SELECT CAST(greatest(0, ceil((x - origin) / w - 1e-8) - 1) AS INTEGER) AS bin, origin, w FROM vals, par2)
SELECT bin, origin + bin * w AS lo, origin + bin * w + w AS hi, count(*) AS count FROM b GROUP BY bin, origin, w"""


ITEM_COUNTS_SQL = counts_sql("item_id")
USER_COUNTS_SQL = counts_sql("user_id")
TOP_ITEMS_SQL = top_sql("item_id")
TOP_USERS_SQL = top_sql("user_id")
TOP_RATINGS_SQL = top_sql("rating")
TOP_RELEASE_YEARS_SQL = top_sql("year_release")
TOP_RATING_YEARS_SQL = top_sql("year_eval")
TOP_GENRES_SQL = top_sql("genres")
HIST_RATING_SQL = histogram_sql("SELECT rating AS x FROM train")
HIST_RELEASE_YEAR_SQL = histogram_sql("SELECT year_release AS x FROM train")
HIST_RATING_YEAR_SQL = histogram_sql("SELECT year_eval AS x FROM train")
HIST_ITEM_ACTIVITY_SQL = histogram_sql("SELECT log10(count(*)) AS x FROM train GROUP BY item_id")
HIST_USER_ACTIVITY_SQL = histogram_sql("SELECT log10(count(*)) AS x FROM train GROUP BY user_id")

DISTINCT_COUNTS_SQL = "WITH " + SPLIT_CTES + "\nSELECT " + ", ".join(
    f"count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) AS {name}"
    for name, c in [("n_genres", "genres"), ("n_items", "item_id"), ("n_users", "user_id"),
                    ("n_release_years", "year_release"), ("n_rating_years", "year_eval")]) + " FROM train"

_SUMMARY_COLUMNS = ["user_id", "item_id", "rating", "year_release", "year_eval"]
COLUMN_SUMMARY_SQL = "WITH " + SPLIT_CTES + ",\nlong AS (\n" + "\nUNION ALL\n".join(
    f"SELECT split, '{c}' AS \"column\", CAST({c} AS DOUBLE) AS v FROM final" for c in _SUMMARY_COLUMNS) + """
)
SELECT split, "column", min(v) AS min, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
       quantile_cont(v, 0.75) AS q3, avg(v) AS mean, max(v) AS max, count_if(v IS NULL) AS n_null
FROM long GROUP BY split, "column"
"""

GENRE_TOKEN_COUNTS_SQL = "WITH " + SPLIT_CTES + """
SELECT genre, count(*) AS n FROM (
  SELECT unnest(list_distinct(string_split(genres, '|'))) AS genre FROM train WHERE genres IS NOT NULL
  UNION ALL SELECT NULL FROM train WHERE genres IS NULL)
GROUP BY genre"""
