"""Property tests: results that must not depend on how rows are chunked or partitioned."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lumenstat.operators.moments import grouped_moments, moments, pool_moments
from lumenstat.operators.splits import ordered_holdout, train_size

SLOW = settings(max_examples=12, deadline=None,
                suppress_health_check=[HealthCheck.function_scoped_fixture])

values = st.lists(st.tuples(st.integers(0, 4),
                            st.one_of(st.none(), st.floats(-1e6, 1e6, allow_nan=False))),
                  min_size=0, max_size=40)


@SLOW
@given(rows=values)
def test_pooled_moments_equal_one_pass_for_any_chunking(spark, rows):
    df = spark.createDataFrame(rows, "chunk int, x double")
    direct = moments(df, "x").first()
    pooled = pool_moments(grouped_moments(df, ["chunk"], "x")).first()
    assert pooled.n == direct.n
    if direct.n == 0:
        assert pooled.mean is None and pooled.var_pop is None
    else:
        scale = max(1.0, max(abs(v) for _, v in rows if v is not None))
        assert math.isclose(pooled.mean, direct.mean, rel_tol=1e-9, abs_tol=1e-9 * scale)
        assert math.isclose(pooled.var_pop, direct.var_pop, rel_tol=1e-7,
                            abs_tol=1e-7 * scale * scale)


@SLOW
@given(keys=st.sets(st.integers(-10**15, 10**15), min_size=0, max_size=60),
       parts=st.integers(1, 6))
def test_ordered_split_is_disjoint_complete_and_stable(spark, keys, parts):
    ordered = sorted(keys)
    df = spark.createDataFrame([(k,) for k in ordered], "row_id long").repartition(parts)
    got = {r.row_id: r.split for r in ordered_holdout(df, "row_id", 0.8).collect()}
    assert set(got) == set(ordered)
    k = train_size(len(ordered), 0.8)
    assert [got[x] for x in ordered] == ["train"] * k + ["test"] * (len(ordered) - k)


texts = st.lists(st.one_of(st.none(), st.text(
    alphabet=st.one_of(st.sampled_from(list(' ",\n\r\t;\\\'')),
                       st.characters(blacklist_categories=("Cs",), blacklist_characters="￿\x00")),
    max_size=30)), min_size=1, max_size=8)


@SLOW
@given(values=texts)
def test_csv_text_round_trip(spark, tmp_path_factory, values):
    from lumenstat.sources.csv_files import read_with_header, write_text
    path = str(tmp_path_factory.mktemp("csv") / "out")
    df = spark.createDataFrame([(str(i), v) for i, v in enumerate(values)], "id string, t string")
    write_text(df, path)
    back = {int(r.id): r.t for r in read_with_header(spark, path).collect()}
    assert back == dict(enumerate(values))
