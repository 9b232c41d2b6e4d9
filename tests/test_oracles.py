"""Every query with SQL beside its code returns the rows DuckDB computes from the same tables.

The SQL states each result relationally (aggregate self-joins, outer joins
with IS NULL, window ranks), independently of the Spark plans.
"""

from __future__ import annotations

import pytest

import compare as C
from freightdesk.plans import batches, costs, imports, reports, statements, waybills

MODULES = (waybills, statements, costs, reports, imports, batches)
TABLES = ["report_records", "bill_stage", "statement_stage", "bills", "bill_cars", "statements",
          "statement_costs", "cards", "requests", "card_stage", "request_stage", "field_rules", "cost_names"]
ORDERED = {"cost_names_sorted"}
NAMES = sorted(p.stem for p in C.SQL_DIR.glob("*.sql"))


def job(name):
    for m in MODULES:
        fn = getattr(m, name, None)
        if fn is not None:
            return fn
    raise LookupError(name)


@pytest.fixture(scope="module")
def duck(sf001):
    return C.duck(sf001, TABLES)


@pytest.mark.parametrize("name", NAMES)
def test_matches_oracle(spark, sf001, duck, name):
    got = C.spark_rows(job(name)(spark, sf001))
    want = C.oracle_rows(duck, C.read_sql(name))
    if name in ORDERED:
        assert got == want
    else:
        assert C.same_multiset(got, want), C.diff(got, want)


def test_every_sql_names_a_job():
    for name in NAMES:
        assert callable(job(name))
