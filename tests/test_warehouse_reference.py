"""Gold refresh, the end-to-end run and key drift against reference SQL, and
recovery after injected failures."""

import pytest

from strata.plans import warehouse_queries as W
from strata.plans import warehouse_sql as S
from tests.oracle import assert_same, duckdb_over

CASES = [
    (W.refresh_gold, S.REFRESH_GOLD_SQL),
    (W.run_warehouse, S.RUN_WAREHOUSE_SQL),
    (W.surrogate_key_drift, S.SURROGATE_KEY_DRIFT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, sf_small, query, sql):
    assert_same(query(spark, sf_small), duckdb_over(sf_small), sql)


def test_interrupted_runs_end_like_a_clean_run(spark, sf_small):
    rows = W.restart_after_failure(spark, sf_small).collect()
    assert len(rows) == 13
    assert all(r["same"] and r["clean_rows"] == r["resumed_rows"] for r in rows)


def test_rerun_with_nothing_new_changes_nothing(spark, sf_small):
    from strata.plans import loads
    from strata.plans.bronze_queries import fresh_warehouse
    wh = fresh_warehouse(spark, sf_small)
    first = loads.run_warehouse(wh).count()
    snapshots = wh.gold_snapshots().count()
    cursors = sorted(tuple(r) for r in wh.watermarks().collect())
    assert loads.run_warehouse(wh).count() == first
    assert wh.gold_snapshots().count() == snapshots
    assert sorted(tuple(r) for r in wh.watermarks().collect()) == cursors
