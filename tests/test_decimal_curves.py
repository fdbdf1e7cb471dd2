"""The decimal EP table against plain Decimal arithmetic of the definitions."""

import math
from collections import defaultdict
from decimal import Decimal, getcontext

from pyspark.sql import functions as F
from perilscope.plans import tables
from perilscope.plans.curve_reports import ep_decimal, ep_decimal_from, ep_precision_check
from perilscope.settings import LOB_NAMES, RETURN_PERIODS

N = 250000


def brute_force_decimal_ep(rows):
    getcontext().prec = 60
    events = defaultdict(lambda: None)
    for lob, period, event, loss in rows:
        if period is None or lob not in LOB_NAMES:
            continue
        key = (lob, period, event)
        if loss is None or (isinstance(loss, float) and math.isnan(loss)):
            events.setdefault(key, None)
            continue
        d = Decimal(str(loss))
        events[key] = d if events.get(key) is None else events[key] + d
    periods = defaultdict(dict)
    for (lob, period, _), v in events.items():
        cur = periods[lob].get(period, ("unset", Decimal(0)))
        oep = v if cur[0] == "unset" else (cur[0] if v is None else (v if cur[0] is None else max(cur[0], v)))
        aep = cur[1] + (v or Decimal(0))
        periods[lob][period] = (oep, aep)
    out = {}
    for lob, per in periods.items():
        for basis, idx in (("OEP", 0), ("AEP", 1)):
            curve = sorted(per.items(), key=lambda kv: (kv[1][idx] is None, -(kv[1][idx] or 0), kv[0]))
            ls = [v[idx] for _, v in curve]
            m = len(ls)
            c = [Decimal(k) / Decimal(N) for k in range(1, m + 2)]
            rp = [Decimal(N) / Decimal(k) for k in range(1, m + 1)]
            tce, acc = [], Decimal(0)
            for k in range(m):
                tce.append(ls[0] if k == 0 else (None if ls[k] is None else ls[k] + rp[k] * acc))
                if k + 1 < m and ls[k] is not None and ls[k + 1] is not None:
                    acc += (ls[k] - ls[k + 1]) * (c[k] + c[k + 1]) / 2
            for pos, t in enumerate(RETURN_PERIODS, start=1):
                k = min(range(m), key=lambda i: (abs(rp[i] - Decimal(t)), i))
                out[(lob, basis, pos)] = (ls[k], rp[k])
                out[(lob, "TCE-" + basis, pos)] = (tce[k], rp[k])
    return out


def test_decimal_table_matches_decimal_arithmetic(spark, small_dir):
    gu = tables.gu(spark, small_dir)
    rows = [tuple(r) for r in gu.select("LobName", "PeriodId", "EventId", "Loss").collect()]
    expected = brute_force_decimal_ep(rows)
    got = {(r["LobName"], r["EPType"], r["pos"]): (r["Loss"], r["ReturnPeriod"]) for r in ep_decimal_from(gu).collect()}
    assert set(got) == set(expected)
    for key, (loss, rp) in expected.items():
        gl, grp = got[key]
        assert (gl is None) == (loss is None), key
        if loss is not None and loss != 0:
            assert abs(gl - loss) / abs(loss) <= Decimal("1e-12"), (key, gl, loss)
        assert abs(grp - rp) / rp <= Decimal("1e-12"), key


def test_decimal_table_order(spark, small_dir):
    rows = ep_decimal(spark, small_dir).collect()
    order = {"OEP": 0, "AEP": 1, "TCE-OEP": 2, "TCE-AEP": 3}
    keys = [(int(r["LobId"]), order[r["EPType"]], -(r["Loss"] if r["Loss"] is not None else Decimal("-1e30"))) for r in rows]
    assert keys == sorted(keys)
