"""Exact quantiles without holding every distinct value in one task.

Spark's exact ``percentile`` keeps a map of all distinct values in its
aggregation buffer, which fails for id columns at scale, and
``percentile_approx`` is approximate. Here an order statistic is found by
refinement: each pass builds a small equi-width histogram of the values that
can still hold the wanted rank (a partial aggregate, so hot values collapse
map-side) and narrows the range to one bucket. A bucket holding a single
distinct value ends the search, so integer columns finish in a few passes.
Only bucket counts reach the driver.

Quantiles interpolate linearly between order statistics: the q-quantile of m
sorted values is the value at position 1 + q(m - 1).
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

BUCKETS = 1024
# A bucket with at most this many rows is resolved by fetching its values.
FETCH_ROWS = 20_000
MAX_PASSES = 40


def _series_key(row: Row, by: list[str]) -> tuple:
    return tuple(row[c] for c in by)


def _series_filter(by: list[str], key: tuple):
    cond = F.lit(True)
    for c, v in zip(by, key):
        cond = cond & F.col(c).eqNullSafe(F.lit(v))
    return cond


def order_statistics(df: DataFrame, value: str, wanted: dict[tuple, set[int]],
                     bounds: dict[tuple, tuple[float, float]], by: list[str], count: str | None = None) -> dict[tuple, dict[int, float]]:
    """Values at 1-based ranks among the non-NULL ``value`` of each series.

    ``wanted`` maps a series key (values of ``by``) to the ranks needed and
    ``bounds`` to the series' (min, max). ``count`` names a column that tells how
    many rows a row stands for.
    """
    rows = F.sum(count) if count else F.count(F.lit(1))
    carried = [value, count] if count else [value]
    found: dict[tuple, dict[int, float]] = defaultdict(dict)
    # open search: (series, rank) -> (lo, hi, rows below lo)
    active = {}
    for key, ranks in wanted.items():
        lo, hi = bounds[key]
        for r in ranks:
            if lo == hi:
                found[key][r] = lo
            else:
                active[(key, r)] = (lo, hi, 0)
    data = df.where(F.col(value).isNotNull())
    for _ in range(MAX_PASSES):
        if not active:
            break
        ranges = {}
        for (key, r), rng in active.items():
            ranges.setdefault((key, rng[0], rng[1]), []).append(r)
        # one histogram per distinct open range, all in one aggregate
        range_ids = {rk: i for i, rk in enumerate(ranges)}
        def bucket_of(lo: float, hi: float):
            return F.least(F.floor((F.col(value) - F.lit(lo)) / F.lit(hi - lo) * BUCKETS),
                           F.lit(BUCKETS - 1)).cast("int")

        spans: dict[tuple, list[tuple[float, float]]] = defaultdict(list)
        for key, lo, hi in range_ids:
            spans[key].append((lo, hi))
        disjoint = all(all(a[1] < b[0] for a, b in zip(sorted(v), sorted(v)[1:])) for v in spans.values())
        if disjoint:
            # each row lies in at most one open range: one CASE, kept in generated code
            rid = F.lit(None).cast("int")
            bucket = F.lit(None).cast("int")
            for (key, lo, hi), i in range_ids.items():
                inside = _series_filter(by, key) & F.col(value).between(lo, hi)
                rid = F.when(inside, F.lit(i)).otherwise(rid)
                bucket = F.when(inside, bucket_of(lo, hi)).otherwise(bucket)
            tagged = data.select(rid.alias("rid"), bucket.alias("bucket"), *carried).where(F.col("rid").isNotNull())
        else:
            # nested ranges of one series: a row may feed several histograms
            matches = [F.when(_series_filter(by, key) & F.col(value).between(lo, hi),
                              F.struct(F.lit(i).alias("rid"), bucket_of(lo, hi).alias("bucket")))
                       for (key, lo, hi), i in range_ids.items()]
            tagged = (data.select(F.explode(F.filter(F.array(*matches), lambda m: m.isNotNull())).alias("m"), *carried)
                      .select("m.rid", "m.bucket", *carried))
        hist = (tagged.groupBy("rid", "bucket")
                .agg(rows.alias("n"), F.min(value).alias("lo"), F.max(value).alias("hi"))
                .collect())
        per_range = defaultdict(list)
        for h in hist:
            per_range[h["rid"]].append(h)
        fetch = []
        new_active = {}
        for (key, lo, hi), i in range_ids.items():
            buckets = sorted(per_range[i], key=lambda h: h["bucket"])
            for r in ranges[(key, lo, hi)]:
                below = active[(key, r)][2]
                cum = below
                for h in buckets:
                    if cum + h["n"] >= r:
                        if h["lo"] == h["hi"]:
                            found[key][r] = float(h["lo"])
                        elif h["n"] <= FETCH_ROWS:
                            fetch.append((key, r, float(h["lo"]), float(h["hi"]), cum))
                        else:
                            new_active[(key, r)] = (float(h["lo"]), float(h["hi"]), cum)
                        break
                    cum += h["n"]
        if fetch:
            # one pass resolves every small bucket: its values are fetched with counts
            wanted_rows = F.lit(False)
            for key, _, lo, hi, _ in fetch:
                wanted_rows = wanted_rows | (_series_filter(by, key) & F.col(value).between(lo, hi))
            fetched = data.where(wanted_rows).groupBy(*by, value).agg(rows.alias("count")).collect()
            values = defaultdict(list)
            for v in fetched:
                values[_series_key(v, by)].append((float(v[value]), v["count"]))
            for key, r, lo, hi, below in fetch:
                cum = below
                for v, c in sorted(x for x in values[key] if lo <= x[0] <= hi):
                    if cum + c >= r:
                        found[key][r] = v
                        break
                    cum += c
        active = new_active
    if active:
        raise RuntimeError("quantile search did not converge")
    return found


def exact_quantiles(df: DataFrame, value: str, probs: list[float], by: list[str] | None = None, count: str | None = None) -> dict[tuple, dict]:
    """Exact linearly interpolated quantiles of ``value`` per series of ``by``.

    With ``count``, each row stands for as many equal ones as that column says.

    Returns ``{series key: {"n": count, "min": .., "max": .., "q": [..]}}``;
    ``q`` is None for a series with no non-NULL value.
    """
    by = list(by or [])
    stats = (df.where(F.col(value).isNotNull()).groupBy(*by)
             .agg((F.sum(count) if count else F.count(F.lit(1))).alias("n"), F.min(value).alias("lo"), F.max(value).alias("hi"))
             .collect())
    out: dict[tuple, dict] = {}
    wanted: dict[tuple, set[int]] = {}
    bounds = {}
    positions = {}
    for s in stats:
        key = _series_key(s, by)
        m = s["n"]
        bounds[key] = (float(s["lo"]), float(s["hi"]))
        pos = [1 + q * (m - 1) for q in probs]
        positions[key] = pos
        wanted[key] = {int(math.floor(p)) for p in pos} | {int(math.ceil(p)) for p in pos}
        out[key] = {"n": m, "min": float(s["lo"]), "max": float(s["hi"]), "q": None}
    stats_at = order_statistics(df, value, wanted, bounds, by, count)
    for key, pos in positions.items():
        vals = stats_at[key]
        qs = []
        for p in pos:
            lo_r, hi_r = int(math.floor(p)), int(math.ceil(p))
            a, b = vals[lo_r], vals[hi_r]
            qs.append(a + (p - lo_r) * (b - a))
        out[key]["q"] = qs
    return out


def quantiles_from_counts(value_counts: list[tuple[float, int]], probs: list[float]) -> list[float] | None:
    """Exact interpolated quantiles from (value, count) pairs of a small domain."""
    pairs = sorted(value_counts)
    m = sum(c for _, c in pairs)
    if m == 0:
        return None

    def at(rank: int) -> float:
        cum = 0
        for v, c in pairs:
            cum += c
            if cum >= rank:
                return v
        return pairs[-1][0]
    out = []
    for q in probs:
        pos = 1 + q * (m - 1)
        lo, hi = int(math.floor(pos)), int(math.ceil(pos))
        a, b = at(lo), at(hi)
        out.append(a + (pos - lo) * (b - a))
    return out
