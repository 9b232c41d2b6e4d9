"""Properties on generated staged rows, checked against brute force in Python.

Generated batches mix NULL, empty and spaces-only cells, keys differing only
in case or trailing spaces, tied versions and repeated rows.  Results must
not depend on how the rows are partitioned.
"""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import cases
from freightdesk.operators.merge import latest_rows, update_matches

KEYS = st.sampled_from([None, "", "  ", "A", "a", "A ", " A", "B"])
VERSIONS = st.sampled_from([None, "", "01.06.2012", "02.06.2012", "28.05.2012", "1.6.2012"])
STATUS = st.sampled_from([None, "", "open", "spoiled", "Spoiled ", "closed"])
ROWS = st.lists(st.tuples(KEYS, VERSIONS, STATUS), min_size=0, max_size=30)


def norm(v):
    return v.rstrip().lower()


def brute_latest(rows, spoiled=False):
    groups = {}
    for r in rows:
        if r[0] is None or r[1] is None:
            continue
        groups.setdefault(norm(r[0]), []).append(r)
    out = []
    for g in groups.values():
        top = max(r[1] for r in g)
        out += [r for r in g if r[1] == top]
    if spoiled:
        out = [r for r in out if r[2] is not None and norm(r[2]) != "spoiled"]
    return Counter(out)


def brute_best(rows):
    best = {}
    for r in rows:
        if r[0] is None or not r[0].strip():
            continue
        k = norm(r[0])
        cand = (r[1], r[2])
        cur = best.get(k)

        def rank(c):
            return tuple((v is not None, v or "") for v in c)
        if cur is None or rank(cand) > rank(cur):
            best[k] = cand
    return best


SETTINGS = settings(max_examples=25, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows=ROWS, parts=st.integers(min_value=1, max_value=5))
def test_latest_rows_match_brute_force(spark, rows, parts):
    df = spark.createDataFrame(rows, cases.STAGE).repartition(parts)
    spec = cases.header_spec()
    got = Counter(tuple(r) for r in latest_rows(df, spec).collect())
    assert got == brute_latest(rows)
    got = Counter(tuple(r) for r in latest_rows(df, spec, status=True).collect())
    assert got == brute_latest(rows, spoiled=True)


@SETTINGS
@given(rows=ROWS, parts=st.integers(min_value=1, max_value=5))
def test_best_update_row_matches_brute_force(spark, rows, parts):
    target = spark.createDataFrame(
        [(i + 1, k, None, None, "old") for i, k in enumerate(["A", "a ", "B", "C"])],
        cases.HEADER)
    df = spark.createDataFrame(rows, cases.STAGE).repartition(parts)
    got = {r["doc_id"]: r["status"] for r in update_matches(df, target, cases.header_spec())
           .collect()}
    best = brute_best(rows)
    want = {}
    for i, k in enumerate(["A", "a ", "B", "C"]):
        if norm(k) in best:
            s = best[norm(k)][1]
            want[i + 1] = s if s is not None and s.strip() else None
    assert got == want
