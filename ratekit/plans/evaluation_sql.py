"""Reference SQL (DuckDB dialect) for the evaluation jobs: every model is fitted on its own, year by year and fold by fold."""

from __future__ import annotations

from ratekit.plans.model_sql import FINAL_KEYS, GENRE_KEYS, PREPARED_CTE, SPLIT_CTES, SWEEP_CTES, effect_ctes, effect_joins
from ratekit.plans.models import REPORT_MODELS

MODELS = [name for name, _ in REPORT_MODELS]


def _prefix(keys: list[str], prefix: str, upto: int, unseen: str = "{}", mu: str = "mu") -> str:
    return f"{mu}.mu" + "".join(" + " + unseen.format(f"{prefix}{j}.b") for j in range(1, upto + 1))


_GAIN_MODELS = ([_prefix(GENRE_KEYS, "eg", k) for k in range(5)] + [_prefix(FINAL_KEYS, "ei", k) for k in range(1, 5)]
                + ["(SELECT any_value(g.prediction) FROM gscored g JOIN best ON g.lam = best.\"lambda\" WHERE g.rating_id = v.rating_id"
                   " AND g.genres IS NOT DISTINCT FROM v.genres AND g.year_release IS NOT DISTINCT FROM v.year_release)"])
MODEL_GAIN_SQL = ("WITH " + SWEEP_CTES + ",\n" + effect_ctes(GENRE_KEYS, 0.0, "eg") + ",\n" + effect_ctes(FINAL_KEYS, 0.0, "ei") + ",\n"
                  + "errors AS (SELECT " + ", ".join(f"power({p} - v.rating, 2) AS e{i}" for i, p in enumerate(_GAIN_MODELS, 1))
                  + f" FROM validation v CROSS JOIN mu{effect_joins(GENRE_KEYS, 'eg')}{effect_joins(FINAL_KEYS, 'ei')}),\n"
                  + "gains AS (" + " UNION ALL ".join(f"SELECT {i} AS step, '{MODELS[i - 1]}' AS model, e{i - 1} - e{i} AS gain FROM errors" for i in range(2, 11)) + """)
SELECT step, model, count(gain) AS n, avg(gain) AS mean_gain, stddev_samp(gain) / sqrt(count(gain)) AS std_error,
       avg(gain) / nullif(stddev_samp(gain) / sqrt(count(gain)), 0) AS z
FROM gains GROUP BY step, model""")

TASTE_MODEL_SQL = ("WITH " + SWEEP_CTES + ",\n" + ",\n".join(
    f"b{i} AS (SELECT g{i}.* FROM g{i} JOIN best ON g{i}.lam = best.\"lambda\")" for i in range(1, 5)) + f""",
every AS (SELECT v.*, {_prefix(FINAL_KEYS, "b", 4)} AS p FROM final v CROSS JOIN mu{effect_joins(FINAL_KEYS, "b")}),
single AS (SELECT DISTINCT genres, unnest(CASE WHEN genres IS NULL THEN [NULL] ELSE string_split(genres, '|') END) AS genre FROM final),
taste AS (SELECT user_id, genre, sum(rating - p) / (count(*) + any_value("lambda")) AS t
          FROM every e JOIN single s ON e.genres IS NOT DISTINCT FROM s.genres CROSS JOIN best WHERE split = 'train' GROUP BY ALL),
asked AS (SELECT DISTINCT user_id, genres FROM validation),
added AS (SELECT a.user_id, a.genres, avg(coalesce(t, 0)) AS t FROM asked a JOIN single s ON a.genres IS NOT DISTINCT FROM s.genres
          LEFT JOIN taste ON taste.user_id = a.user_id AND taste.genre IS NOT DISTINCT FROM s.genre GROUP BY ALL)
SELECT count(*) AS n, count_if(p IS NULL) AS n_missing,
       CASE WHEN count_if(p IS NULL) = 0 AND count(*) > 0 THEN sqrt(avg(power(p - rating, 2))) END AS rmse_without,
       CASE WHEN count_if(p IS NULL) = 0 AND count(*) > 0 THEN sqrt(avg(power(p + t - rating, 2))) END AS rmse_with
FROM every v JOIN added a ON v.user_id = a.user_id AND v.genres IS NOT DISTINCT FROM a.genres WHERE split = 'validation'""")


def _fold_ctes(f: int) -> str:
    return (f"t{f} AS (SELECT * FROM p WHERE item_id % 10 <> {f}), m{f} AS (SELECT avg(rating) AS mu FROM t{f}),\n"
            + effect_ctes(GENRE_KEYS, 0.0, f"g{f}_", f"t{f}", f"m{f}") + ",\n" + effect_ctes(FINAL_KEYS, 0.0, f"i{f}_", f"t{f}", f"m{f}"))


def _fold_rows(f: int) -> str:
    out = []
    for i in range(1, 10):
        keys, prefix, k = (GENRE_KEYS, f"g{f}_", i - 1) if i <= 5 else (FINAL_KEYS, f"i{f}_", i - 5)
        unseen = " OR ".join(f"{prefix}{j}.b IS NULL" for j in range(1, k + 1)) or "false"
        out.append(f"SELECT {i} AS step, '{MODELS[i - 1]}' AS model, {unseen} AS unseen, "
                   f"power({_prefix(keys, prefix, k, 'coalesce({}, 0)', f'm{f}')} - v.rating, 2) AS e "
                   f"FROM p v CROSS JOIN m{f}{effect_joins(keys[:k], prefix)} WHERE v.item_id % 10 = {f}")
    return "\nUNION ALL\n".join(out)


NEW_FILM_SQL = ("WITH " + PREPARED_CTE + ",\n" + ",\n".join(map(_fold_ctes, range(10))) + ",\nscored AS ("
                + "\nUNION ALL\n".join(map(_fold_rows, range(10))) + """)
SELECT step, model, count(*) AS n, count_if(unseen) AS n_unseen, sqrt(avg(e)) AS rmse FROM scored GROUP BY step, model""")

BACKTEST_SQL = """
WITH p AS (SELECT DISTINCT rating_id, user_id, item_id, rating, CAST(year(loaded_at AT TIME ZONE 'UTC') AS INTEGER) AS y FROM rating_events),
models AS (SELECT m, avg(rating) AS mu FROM (SELECT DISTINCT unnest([y, y - 1]) AS m FROM p) JOIN p ON y < m GROUP BY m),
film AS (SELECT m, item_id, sum(rating - mu) / (count(*) + 3.0) AS b FROM p JOIN models ON y < m GROUP BY ALL),
person AS (SELECT m, user_id, sum(rating - mu - film.b) / (count(*) + 3.0) AS b FROM p JOIN models ON y < m JOIN film USING (m, item_id) GROUP BY ALL),
scored AS (SELECT y, m, film.b AS i, person.b AS u, power(mu + coalesce(film.b, 0) + coalesce(person.b, 0) - rating, 2) AS e
           FROM p JOIN models ON m IN (y, y - 1) LEFT JOIN film USING (m, item_id) LEFT JOIN person USING (m, user_id))
SELECT y AS year, count_if(m = y) AS n, count_if(m = y AND u IS NULL) AS n_new_users, count_if(m = y AND i IS NULL) AS n_new_items,
       sqrt(avg(e) FILTER (m = y)) AS rmse_refit, sqrt(avg(e) FILTER (m < y)) AS rmse_stale
FROM scored GROUP BY y
"""
