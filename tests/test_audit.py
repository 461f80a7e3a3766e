"""Audit operators on small tables the tests build, with NULL keys, NULL dates and
repeated rows, checked against brute-force counts in Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from tidecast.operators import audit as A

D0 = dt.date(2024, 3, 1)


def day(i: int) -> dt.date:
    return D0 + dt.timedelta(days=i)


def _rows():
    return [
        (day(0), 1, 10.0),
        (day(0), 1, 10.0),  # exact repeat
        (day(0), 1, 12.0),  # restatement of the same key
        (day(1), 1, 11.0),
        (day(2), 1, 9.0),
        (day(0), 2, 5.0),
        (day(2), 2, 6.0),
        (day(1), None, 7.0),
        (day(1), None, 7.0),
        (None, 2, 1.0),
        (day(3), 3, float("nan")),
    ]


def test_key_day_counts_and_coverage_match_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "Date date, StoreID long, StoreNetSales double")

    pairs = Counter((d, k) for d, k, _ in rows)
    want_days = {k: len({d for d, kk in pairs if kk == k and d is not None}) for _, k in pairs}
    want_extra = {k: sum(c - 1 for (d, kk), c in pairs.items() if kk == k) for _, k in pairs}
    got = {r["StoreID"]: r for r in A.key_day_counts(df).collect()}
    assert set(got) == set(want_days)
    for k in want_days:
        assert got[k]["n_days"] == want_days[k]
        assert got[k]["extra_rows"] == want_extra[k]

    all_days = len({d for d, _, _ in rows if d is not None})
    cov = {r["StoreID"]: r for r in A.store_coverage(df).collect()}
    assert None not in cov
    for k, r in cov.items():
        assert r["n_days"] == want_days[k]
        assert r["missing_days"] == all_days - want_days[k]


def test_audit_summary_counts_repeats_and_lacking_stores(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "Date date, StoreID long, StoreNetSales double")
    r = A.audit_summary(df).collect()[0]
    assert r["n_rows"] == len(rows)
    assert r["duplicate_keys"] == len(rows) - len({(d, k) for d, k, _ in rows})
    assert r["distinct_dates"] == 4
    assert [(s["StoreID"], s["missing_days"]) for s in r["stores_missing_dates"]] == [(1, 1), (2, 2), (3, 3)]
    assert r["null_counts"]["StoreNetSales"] == 1 and r["null_counts"]["StoreID"] == 2
    assert r["sales_count"] == len(rows) - 1
