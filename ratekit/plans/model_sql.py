"""Reference SQL (DuckDB dialect) for the split and the model jobs.

Each constant is one statement over the tables registered as views under
their names (``rating_events``, ``films``, ...). The statements spell out the
documented semantics directly: a window ranks each whole stratum, each model
is a plain chain of grouped aggregates and joins, and the lambda sweep cross
joins the grid. They check the Spark jobs on small tables; they are not meant
to run at scale.
"""

from __future__ import annotations

# The release year read by position from a title (fifth-last to second-last characters).
def release_year_sql(title: str) -> str:
    digits = (f"trim(CASE WHEN length({title}) >= 5 THEN substr({title}, length({title}) - 4, 4) "
              f"ELSE substr({title}, 1, length({title}) - 1) END, ' ')")
    return f"CASE WHEN regexp_full_match({digits}, '[+-]?[0-9]+') THEN TRY_CAST({digits} AS INTEGER) END"


def rating_year_sql(seconds: str) -> str:
    """UTC calendar year of epoch seconds."""
    return f"CAST(year(DATE '1970-01-01' + CAST(floor({seconds} / 86400) AS INTEGER)) AS INTEGER)"


PREPARED_CTE = f"""
p AS (
  SELECT r.rating_id, r.user_id, r.item_id, r.rating, f.genres,
         {release_year_sql('f.title')} AS year_release,
         {rating_year_sql('r.rated_at')} AS year_eval
  FROM rating_events r LEFT JOIN films f ON r.item_id = f.item_id
)"""

P_COLUMNS = "rating_id, user_id, item_id, rating, genres, year_release, year_eval"
HASH_RATING_ID = "md5('1|' || CAST(rating_id AS VARCHAR))"
ORDER_RATING_ID = "rating_id, genres NULLS FIRST, year_release NULLS FIRST"


def split_ctes(source: str = "p", columns: str = P_COLUMNS, hash_sql: str = HASH_RATING_ID,
               order_sql: str = ORDER_RATING_ID, x: str = "") -> str:
    """CTEs ``{x}s`` (holdout/train), ``{x}final``, ``{x}train``, ``{x}validation``, ``{x}mu``."""
    return f"""
{x}cuts AS (
  SELECT list_sort(list_distinct(quantile_cont(rating, [0.0, 0.25, 0.5, 0.75, 1.0]))) AS c FROM {source}
),
{x}strat AS (
  SELECT q.*, len(list_filter(c, lambda v: v > c[1] AND v < c[len(c)] AND q.rating > v)) AS stratum
  FROM {source} q, {x}cuts
),
{x}ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY stratum ORDER BY {hash_sql}, {order_sql}) AS rn,
         count(*) OVER (PARTITION BY stratum) AS n_stratum
  FROM {x}strat
),
{x}s AS (
  SELECT {columns}, CASE WHEN rn <= ceil(n_stratum * 0.1) THEN 'holdout' ELSE 'train' END AS split
  FROM {x}ranked
),
{x}tr0 AS (SELECT * FROM {x}s WHERE split = 'train'),
{x}ho AS (
  SELECT h.*, (EXISTS (SELECT 1 FROM {x}tr0 WHERE {x}tr0.item_id IS NOT DISTINCT FROM h.item_id)
               AND EXISTS (SELECT 1 FROM {x}tr0 WHERE {x}tr0.user_id IS NOT DISTINCT FROM h.user_id)) AS covered
  FROM {x}s h WHERE split = 'holdout'
),
{x}final AS (
  SELECT {columns}, 'train' AS split FROM {x}tr0
  UNION ALL
  SELECT {columns}, CASE WHEN covered THEN 'validation' ELSE 'train' END AS split FROM {x}ho
),
{x}train AS (SELECT * FROM {x}final WHERE split = 'train'),
{x}validation AS (SELECT * FROM {x}final WHERE split = 'validation'),
{x}mu AS (SELECT avg(rating) AS mu, count(*) AS n FROM {x}train)"""


SPLIT_CTES = PREPARED_CTE + "," + split_ctes()


def effect_ctes(keys: list[str], lam: float, prefix: str = "e", train: str = "train", mu: str = "mu") -> str:
    """CTEs e1..eK: the one-pass effect tables of ``keys`` at ``lam``."""
    parts = []
    for i, k in enumerate(keys, start=1):
        joins = "".join(
            f" JOIN {prefix}{j} ON t.{keys[j - 1]} IS NOT DISTINCT FROM {prefix}{j}.{keys[j - 1]}"
            for j in range(1, i))
        resid = f"t.rating - {mu}.mu" + "".join(f" - {prefix}{j}.b" for j in range(1, i))
        parts.append(
            f"{prefix}{i} AS (SELECT t.{k} AS {k}, sum({resid}) / (count(*) + CAST({lam!r} AS DOUBLE)) AS b, "
            f"count(*) AS n FROM {train} t CROSS JOIN {mu}{joins} GROUP BY t.{k})")
    return ",\n".join(parts)


def prediction_sql(keys: list[str], prefix: str = "e", mu: str = "mu") -> str:
    return f"{mu}.mu" + "".join(f" + {prefix}{j}.b" for j in range(1, len(keys) + 1))


def effect_joins(keys: list[str], prefix: str = "e", row: str = "v") -> str:
    return "".join(f" LEFT JOIN {prefix}{j} ON {row}.{k} IS NOT DISTINCT FROM {prefix}{j}.{k}"
                   for j, k in enumerate(keys, start=1))


def scored_cte(keys: list[str], prefix: str = "e", source: str = "validation", mu: str = "mu",
               name: str = "scored") -> str:
    """CTE ``scored``: the rows of ``source`` with their prediction."""
    return (f"{name} AS (SELECT v.*, {prediction_sql(keys, prefix, mu)} AS prediction "
            f"FROM {source} v CROSS JOIN {mu}{effect_joins(keys, prefix)})")


def rmse_select(source: str = "scored") -> str:
    return f"""
SELECT CASE WHEN count_if(prediction IS NULL) = 0 AND count(*) > 0
            THEN sqrt(avg((prediction - rating) * (prediction - rating))) END AS rmse,
       count(*) AS n, count_if(prediction IS NULL) AS n_missing
FROM {source}"""


def keyed_rmse_sql(keys: list[str], lam: float = 0.0) -> str:
    """One statement: validation rmse, n, n_missing of the keyed model."""
    ctes = SPLIT_CTES
    if keys:
        ctes += ",\n" + effect_ctes(keys, lam)
    return "WITH " + ctes + ",\n" + scored_cte(keys) + rmse_select()


def _effects_union(keys: list[str], prefix: str = "e") -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{k}' AS key, CAST({k} AS BIGINT) AS value, b AS effect, n FROM {prefix}{i}"
        for i, k in enumerate(keys, start=1))


FINAL_KEYS = ["item_id", "user_id", "year_release", "year_eval"]
GENRE_KEYS = ["genres", "user_id", "year_release", "year_eval"]

LAMBDAS_CTE = "lams AS (SELECT CAST(i AS DOUBLE) * 0.25 AS lam FROM range(41) t(i))"


def grid_ctes(keys: list[str], prefix: str = "g", train: str = "train", mu: str = "mu") -> str:
    """CTEs g1..gK: effect tables per (lambda, key value), the grid cross joined."""
    parts = []
    for i, k in enumerate(keys, start=1):
        joins = "".join(
            f" JOIN {prefix}{j} ON {prefix}{j}.lam = l.lam AND t.{keys[j - 1]} IS NOT DISTINCT FROM {prefix}{j}.{keys[j - 1]}"
            for j in range(1, i))
        resid = f"t.rating - {mu}.mu" + "".join(f" - {prefix}{j}.b" for j in range(1, i))
        parts.append(
            f"{prefix}{i} AS (SELECT l.lam, t.{k} AS {k}, sum({resid}) / (count(*) + l.lam) AS b, count(*) AS n "
            f"FROM {train} t CROSS JOIN {mu} CROSS JOIN lams l{joins} GROUP BY l.lam, t.{k})")
    return ",\n".join(parts)


def grid_scored_cte(keys: list[str], prefix: str = "g", source: str = "validation", mu: str = "mu",
                    name: str = "gscored") -> str:
    joins = "".join(
        f" LEFT JOIN {prefix}{j} ON {prefix}{j}.lam = l.lam AND v.{k} IS NOT DISTINCT FROM {prefix}{j}.{k}"
        for j, k in enumerate(keys, start=1))
    pred = f"{mu}.mu" + "".join(f" + {prefix}{j}.b" for j in range(1, len(keys) + 1))
    return f"{name} AS (SELECT l.lam, v.*, {pred} AS prediction FROM {source} v CROSS JOIN {mu} CROSS JOIN lams l{joins})"


def curve_cte(source: str = "gscored", name: str = "curve") -> str:
    return f"""{name} AS (
  SELECT lam AS "lambda",
         CASE WHEN count_if(prediction IS NULL) = 0 AND count(*) > 0
              THEN sqrt(avg((prediction - rating) * (prediction - rating))) END AS rmse,
         count(*) AS n, count_if(prediction IS NULL) AS n_missing
  FROM {source} GROUP BY lam)"""


def best_cte(curve: str = "curve", name: str = "best") -> str:
    return (f"{name} AS (SELECT \"lambda\", rmse FROM {curve} WHERE rmse IS NOT NULL "
            f"ORDER BY rmse, \"lambda\" LIMIT 1)")


def sweep_ctes(base: str) -> str:
    """``base`` (CTEs ending in train, validation and mu) plus the sweep's grid, curve and best."""
    return (base + ",\n" + LAMBDAS_CTE + ",\n" + grid_ctes(FINAL_KEYS) + ",\n"
            + grid_scored_cte(FINAL_KEYS) + ",\n" + curve_cte() + ",\n" + best_cte())


SWEEP_CTES = sweep_ctes(SPLIT_CTES)

COVERAGE_SPLIT_SQL = "WITH " + SPLIT_CTES + "\nSELECT * FROM final"
EXPORTED_SPLIT_SQL = ("WITH " + SPLIT_CTES +
                      "\nSELECT user_id, item_id, rating, genres, year_release, year_eval, split FROM final")
STRATIFIED_SPLIT_SQL = "WITH " + SPLIT_CTES + "\nSELECT * FROM s"
HOLDOUT_COVERED_SQL = "WITH " + SPLIT_CTES + f"\nSELECT {P_COLUMNS} FROM ho WHERE covered"
HOLDOUT_UNCOVERED_SQL = "WITH " + SPLIT_CTES + f"\nSELECT {P_COLUMNS} FROM ho WHERE NOT covered"
PREPARED_SQL = "WITH " + PREPARED_CTE + "\nSELECT * FROM p"
GLOBAL_MEAN_SQL = "WITH " + SPLIT_CTES + "\nSELECT mu, n FROM mu"

MEAN_RMSE_SQL = keyed_rmse_sql([])
GENRE_RMSE_SQL = keyed_rmse_sql(["genres"])
GENRE_USER_RMSE_SQL = keyed_rmse_sql(["genres", "user_id"])
GENRE_USER_RELEASE_RMSE_SQL = keyed_rmse_sql(["genres", "user_id", "year_release"])
GENRE_USER_RELEASE_EVAL_RMSE_SQL = keyed_rmse_sql(GENRE_KEYS)
ITEM_RMSE_SQL = keyed_rmse_sql(["item_id"])
ITEM_USER_RMSE_SQL = keyed_rmse_sql(["item_id", "user_id"])
ITEM_USER_RELEASE_RMSE_SQL = keyed_rmse_sql(["item_id", "user_id", "year_release"])
ITEM_USER_RELEASE_EVAL_RMSE_SQL = keyed_rmse_sql(FINAL_KEYS)
USER_ITEM_RMSE_SQL = keyed_rmse_sql(["user_id", "item_id"])

GROUP_EFFECTS_SQL = ("WITH " + SPLIT_CTES + ",\n" + effect_ctes(["item_id", "user_id"], 0.0) + "\n"
                     + _effects_union(["item_id", "user_id"]))
SHRUNK_EFFECTS_SQL = ("WITH " + SPLIT_CTES + ",\n" + effect_ctes(FINAL_KEYS, 3.0) + "\n"
                      + _effects_union(FINAL_KEYS))

LAMBDA_SWEEP_SQL = "WITH " + SWEEP_CTES + "\nSELECT \"lambda\", rmse, n_missing FROM curve"
BEST_LAMBDA_SQL = "WITH " + SWEEP_CTES + "\nSELECT \"lambda\", rmse FROM best"
REGULARIZED_SQL = ("WITH " + SWEEP_CTES +
                   "\nSELECT c.\"lambda\", c.rmse, c.n, c.n_missing FROM curve c JOIN best b ON c.\"lambda\" = b.\"lambda\"")
PREDICTIONS_SQL = ("WITH " + SWEEP_CTES + "\nSELECT rating_id, user_id, item_id, rating, prediction "
                   "FROM gscored JOIN best ON gscored.lam = best.\"lambda\"")
RMSE_BY_RATING_YEAR_SQL = ("WITH " + SWEEP_CTES + """
SELECT year_eval, count(*) AS n, count_if(prediction IS NULL) AS n_missing,
       CASE WHEN count_if(prediction IS NULL) = 0 THEN sqrt(avg((prediction - rating) * (prediction - rating))) END AS rmse
FROM gscored JOIN best ON gscored.lam = best."lambda" GROUP BY year_eval""")
FIT_FINAL_MODEL_SQL = ("WITH " + SWEEP_CTES + "\nSELECT 0 AS stage, 'mu' AS key, CAST(NULL AS BIGINT) AS value, "
                       "mu AS effect, n FROM mu\nUNION ALL\n" + "\nUNION ALL\n".join(
                           f"SELECT {i} AS stage, '{k}' AS key, CAST(g{i}.{k} AS BIGINT) AS value, g{i}.b AS effect, "
                           f"g{i}.n FROM g{i} JOIN best ON g{i}.lam = best.\"lambda\""
                           for i, k in enumerate(FINAL_KEYS, start=1)))


def _prefix_rmse(keys: list[str], prefix: str, upto: int) -> str:
    pred = "mu.mu" + "".join(f" + {prefix}{j}.b" for j in range(1, upto + 1))
    joins = effect_joins(keys[:upto], prefix)
    return (f"(SELECT CASE WHEN count_if(({pred}) IS NULL) = 0 THEN sqrt(avg((({pred}) - v.rating) * "
            f"(({pred}) - v.rating))) END FROM validation v CROSS JOIN mu{joins})")


def report_sql(base: str) -> str:
    """The ten-row model report over the train and validation of ``base``."""
    return ("WITH " + sweep_ctes(base) + ",\n" + effect_ctes(GENRE_KEYS, 0.0, "eg") + ",\n"
            + effect_ctes(FINAL_KEYS, 0.0, "ei") + "\nSELECT * FROM (VALUES\n" + ",\n".join(
                [f"(1, 'model_mean', {_prefix_rmse([], 'eg', 0)})"]
                + [f"({1 + k}, '{name}', {_prefix_rmse(GENRE_KEYS, 'eg', k)})" for k, name in
                   enumerate(["model_genre", "model_genre_user", "model_genre_user_release",
                              "model_genre_user_release_eval"], start=1)]
                + [f"({5 + k}, '{name}', {_prefix_rmse(FINAL_KEYS, 'ei', k)})" for k, name in
                   enumerate(["model_item", "model_item_user", "model_item_user_release",
                              "model_item_user_release_eval"], start=1)]
                + ["(10, 'model_regularized', (SELECT rmse FROM best))"])
            + "\n) AS r(step, model, rmse)")


MODEL_REPORT_SQL = report_sql(SPLIT_CTES)

RECOMMEND_SQL = ("WITH " + SWEEP_CTES + """,
bi AS (SELECT g1.item_id, g1.b FROM g1 JOIN best ON g1.lam = best."lambda"),
bu AS (SELECT g2.user_id, g2.b FROM g2 JOIN best ON g2.lam = best."lambda"),
rated AS (SELECT DISTINCT user_id, item_id FROM train),
cand AS (
  SELECT bu.user_id, bi.item_id, mu.mu + bi.b + bu.b AS prediction
  FROM bu CROSS JOIN bi CROSS JOIN mu
  WHERE NOT EXISTS (SELECT 1 FROM rated r WHERE r.user_id = bu.user_id AND r.item_id = bi.item_id)
)
SELECT user_id, CAST(rank AS INTEGER) AS rank, item_id, prediction FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY prediction DESC, item_id) AS rank FROM cand)
WHERE rank <= 10""")

UNSEEN_KEYS_SQL = "WITH " + SPLIT_CTES + "\n" + "\nUNION ALL\n".join(
    f"""SELECT '{k}' AS key, (SELECT count(*) FROM validation) AS n_validation, count(*) AS n_unseen,
       count(DISTINCT {k}) + coalesce(max(CASE WHEN {k} IS NULL THEN 1 ELSE 0 END), 0) AS n_unseen_values
FROM validation v WHERE NOT EXISTS (SELECT 1 FROM train t WHERE t.{k} IS NOT DISTINCT FROM v.{k})"""
    for k in ["genres", "user_id", "item_id", "year_release", "year_eval"])

# Inner split of train (same rules), sweep on it, refit on all of train at the best lambda.
TUNE_INNER_SQL = ("WITH " + SPLIT_CTES + ",\n" + split_ctes("train", P_COLUMNS, x="i_") + ",\n" + LAMBDAS_CTE
                  + ",\n" + grid_ctes(FINAL_KEYS, "ig", "i_train", "i_mu") + ",\n"
                  + grid_scored_cte(FINAL_KEYS, "ig", "i_validation", "i_mu", "i_scored") + ",\n"
                  + curve_cte("i_scored", "i_curve") + ",\n" + best_cte("i_curve", "i_best") + ",\n"
                  + grid_ctes(FINAL_KEYS) + ",\n" + grid_scored_cte(FINAL_KEYS) + ",\n" + curve_cte() + """
SELECT b."lambda", b.rmse AS inner_rmse, c.rmse, c.n_missing FROM i_best b JOIN curve c ON c."lambda" = b."lambda"
""")

SCORE_NEW_SQL = """WITH
p AS (
  SELECT r.rating_id, r.user_id, r.item_id, r.rating, r.loaded_at FROM rating_events r
  LEFT JOIN films f ON r.item_id = f.item_id
),
train AS (SELECT * FROM p WHERE epoch_us(loaded_at) < 1577836800000000),
later AS (SELECT * FROM p WHERE epoch_us(loaded_at) >= 1577836800000000),
mu AS (SELECT avg(rating) AS mu FROM train),
""" + effect_ctes(["item_id", "user_id"], 0.0) + """
SELECT count(*) AS n, count_if(e2.b IS NULL) AS n_unseen_user, count_if(e1.b IS NULL) AS n_unseen_item,
       sqrt(avg((mu.mu + coalesce(e1.b, 0) + coalesce(e2.b, 0) - v.rating)
                * (mu.mu + coalesce(e1.b, 0) + coalesce(e2.b, 0) - v.rating))) AS rmse
FROM later v CROSS JOIN mu LEFT JOIN e1 ON v.item_id = e1.item_id LEFT JOIN e2 ON v.user_id = e2.user_id"""

RMSE_BY_USER_ACTIVITY_SQL = ("WITH " + SWEEP_CTES + """,
act AS (SELECT user_id, CAST(floor(log10(count(*))) AS INTEGER) AS activity_bin FROM train GROUP BY user_id),
best_scored AS (SELECT g.* FROM gscored g JOIN best ON g.lam = best."lambda")
SELECT a.activity_bin, count(DISTINCT s.user_id) AS n_users, count(*) AS n,
       count_if(s.prediction IS NULL) AS n_missing,
       CASE WHEN count_if(s.prediction IS NULL) = 0 THEN sqrt(avg((s.prediction - s.rating) * (s.prediction - s.rating))) END
         AS rmse
FROM best_scored s LEFT JOIN act a ON s.user_id = a.user_id GROUP BY a.activity_bin""")

ITEM_RATING_STATS_SQL = ("WITH " + SWEEP_CTES + """,
st AS (SELECT item_id, count(*) AS n, avg(rating) AS mean_rating FROM train GROUP BY item_id),
b1 AS (SELECT g1.item_id, g1.b FROM g1 JOIN best ON g1.lam = best."lambda")
SELECT st.item_id, st.n, st.mean_rating, b1.b AS effect, mu.mu + b1.b AS shrunk_mean
FROM st CROSS JOIN mu LEFT JOIN b1 ON st.item_id = b1.item_id""")

RMSE_BY_FILM_ACTIVITY_SQL = ("WITH " + SWEEP_CTES + """,
act AS (SELECT item_id, CAST(floor(log10(count(*))) AS INTEGER) AS activity_bin FROM train GROUP BY item_id),
best_scored AS (SELECT g.* FROM gscored g JOIN best ON g.lam = best."lambda")
SELECT a.activity_bin, count(DISTINCT s.item_id) AS n_items, count(*) AS n,
       count_if(s.prediction IS NULL) AS n_missing,
       CASE WHEN count_if(s.prediction IS NULL) = 0 THEN sqrt(avg((s.prediction - s.rating) * (s.prediction - s.rating))) END
         AS rmse
FROM best_scored s LEFT JOIN act a ON s.item_id = a.item_id GROUP BY a.activity_bin""")
