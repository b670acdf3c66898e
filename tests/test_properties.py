"""Property tests: the distributed operators against brute-force Python
versions on random small inputs."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.operators.relational import dense_key, greatest_per_key, upsert

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
keys = st.one_of(st.none(), st.integers(min_value=0, max_value=6))
values = st.one_of(st.none(), st.sampled_from(["a", "b", "c"]))


@SETTINGS
@given(rows=st.lists(st.tuples(keys, values), min_size=0, max_size=40))
def test_dense_key_numbers_rows_in_key_order(spark, rows):
    numbered = dense_key(spark.createDataFrame(rows, "k int, v string"), ["k"], "n")
    got = sorted(numbered.df.collect(), key=lambda r: r["n"])
    assert [r["n"] for r in got] == list(range(1, len(rows) + 1))
    expected = sorted(rows, key=lambda r: (r[0] is None, r[0] if r[0] is not None else 0,
                                           r[1] is None, r[1] or ""))
    assert [(r["k"], r["v"]) for r in got] == expected


@SETTINGS
@given(rows=st.lists(st.tuples(keys, st.integers(0, 3), values), min_size=1, max_size=30))
def test_greatest_per_key_matches_python(spark, rows):
    got = {(r["k"], r["t"], r["v"]) for r in
           greatest_per_key(spark.createDataFrame(rows, "k int, t int, v string"), ["k"], ["t"]).collect()}
    best = {}
    for k, t, v in rows:
        rank = (t, v is not None, v or "")
        if k not in best or rank > best[k][0]:
            best[k] = (rank, (k, t, v))
    assert got == {row for _, row in best.values()}


@SETTINGS
@given(target=st.lists(st.tuples(keys, values), max_size=20),
       delta_keys=st.lists(keys, max_size=10, unique=True), fill=values)
def test_upsert_matches_python_merge(spark, target, delta_keys, fill):
    delta = [(k, fill, "new") for k in delta_keys]
    cols = "k int, v string, stamp string"
    t_rows = [(k, v, "old") for k, v in target]
    for limit in (100, 0):
        out = upsert(spark.createDataFrame(t_rows, cols), spark.createDataFrame(delta, cols), ["k"], ["v"],
                     "stamp", F.lit("now"), max_broadcast_rows=limit)
        got = sorted((tuple(r) for r in out.collect()), key=repr)
        by_key = {k: (k, v, s) for k, v, s in delta if k is not None}
        expected = [(k, by_key[k][1], "now") if k in by_key else (k, v, s) for k, v, s in t_rows]
        present = {k for k, _, _ in t_rows if k is not None}
        expected += [(k, v, "now") for k, v, _ in delta if k is None or k not in present]
        assert got == sorted(expected, key=repr)
