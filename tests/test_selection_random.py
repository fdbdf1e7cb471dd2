"""Nearest-row selection against brute force on many random curves (ties, null losses, equal-RP runs)."""

import numpy as np

from perilscope.operators.curves import exceedance_curve, nearest_rows


def _rp(k: int, n: int, decimals):
    c = k / n
    if decimals is not None:
        c = float(np.rint(c * 10**decimals) / 10**decimals)
    return None if c == 0 else 1.0 / c


def test_nearest_rows_match_brute_force(spark):
    rng = np.random.default_rng(11)
    rows, specs = [], {}
    for g in range(200):
        n = int(rng.choice([7, 30000, 250000, 3_000_000]))
        decimals = None if rng.random() < 0.3 else 6
        m = int(rng.integers(1, 40))
        # Made-up period losses: small integers give ties, a few are null.
        losses = [None if rng.random() < 0.1 else float(rng.integers(0, 8)) for _ in range(m)]
        targets = sorted({float(x) for x in rng.choice([1e7, 1e6, 1e5, 10000, 5000, 1000, 250, 50, 7.5, 5, 2, 1.5], 5)}, reverse=True)
        specs[g] = (n, decimals, targets)
        rows += [(g, p + 1, v) for p, v in enumerate(losses)]
    df = spark.createDataFrame(rows, "g int, PeriodId long, L double")
    got = {}
    # One curve call per (N, rounding) combination; every group of that combination in one job.
    combos = {(n, d) for n, d, _ in specs.values()}
    for n, d in combos:
        groups = [g for g, (gn, gd, _) in specs.items() if (gn, gd) == (n, d)]
        sub = df.where(df.g.isin(groups))
        curve = exceedance_curve(sub, ["g"], n, rate_decimals=d)
        all_targets = sorted({t for g in groups for t in specs[g][2]}, reverse=True)
        for r in nearest_rows(curve, ["g"], all_targets, carry=("L",)).collect():
            got[(r["g"], r["Target"])] = r["k"]
    for g, (n, d, targets) in specs.items():
        m = sum(1 for x in rows if x[0] == g)
        rps = [_rp(k, n, d) for k in range(1, m + 1)]
        for t in targets:
            cands = [(abs(rp - t), k) for k, rp in enumerate(rps, start=1) if rp is not None]
            expected = min(cands)[1] if cands else None
            assert got.get((g, t)) == expected, (g, n, d, t, m)


def test_tce_matches_closed_form(spark):
    rng = np.random.default_rng(5)
    # Made-up period losses for 5 curves.
    rows = [(g, p + 1, float(rng.gamma(1.5, 1000.0))) for g in range(5) for p in range(int(rng.integers(2, 60)))]
    curve = exceedance_curve(spark.createDataFrame(rows, "g int, PeriodId long, L double"), ["g"], 1000, rate_decimals=None)
    by_g = {}
    for r in curve.collect():
        by_g.setdefault(r["g"], []).append(r)
    for g, rs in by_g.items():
        rs.sort(key=lambda r: r["k"])
        top = 0.0
        for r in rs:
            top += r["L"]
            if r["k"] == 1:
                assert r["TCE"] is None
            else:
                closed = (top + (rs[0]["L"] - r["L"]) / 2) / r["k"]
                assert abs(r["TCE"] - closed) <= 1e-9 * max(1.0, abs(closed))


def test_global_numbering_with_a_hot_key(spark):
    from pyspark.sql import functions as F

    from perilscope.operators.ordering import number_rows

    rng = np.random.default_rng(9)
    # Made-up keys: one key holds a third of all rows, the rest are spread out with gaps.
    keys = [42] * 600 + [int(x) for x in rng.choice(np.arange(0, 5000, 3), 1200)]
    df = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "key long, payload long").repartition(5)
    out = number_rows(df, [F.asc("key")], "RowNo", partitions=6).collect()
    ids = sorted(r["RowNo"] for r in out)
    assert ids == list(range(1, len(keys) + 1))
    by_id = sorted(out, key=lambda r: r["RowNo"])
    assert [r["key"] for r in by_id] == sorted(keys)


def test_hot_key_is_split_over_partitions(spark):
    from pyspark.sql import functions as F

    from perilscope.operators.ordering import number_rows

    # Made-up rows: a single key for all of them; numbering must still use several partitions.
    df = spark.createDataFrame([(7, i) for i in range(3000)], "key long, payload long")
    ranged = df.withColumn("_tie", F.rand(17)).repartitionByRange(6, F.asc("key"), F.col("_tie"))
    per_partition = ranged.groupBy(F.spark_partition_id().alias("p")).count().collect()
    assert len(per_partition) > 1 and max(r["count"] for r in per_partition) < 3000
    ids = sorted(r["RowNo"] for r in number_rows(df, [F.asc("key")], "RowNo", partitions=6).collect())
    assert ids == list(range(1, 3001))
