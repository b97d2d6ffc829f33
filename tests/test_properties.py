"""Property tests: keyed survivors equal a brute-force choice, on random rows
with nulls, repeats and repeated keys (all values made up)."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from erpmeld.operators.dedup import ascending_nulls_last, first_per_key
from erpmeld.plans.materials import material_plants, valuations
from tests.builders import extract

text = st.one_of(st.none(), st.sampled_from(["", " ", "A", "B", "a", "A-B"]))
number = st.one_of(st.none(), st.sampled_from([0.0, 1.5, 2.0, -3.0]))
row = st.tuples(st.sampled_from(["K1", "K2", None]), text, text, number)
SLOW = settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _nulls_last(value):
    return (value is None, value if value is not None else 0)


@SLOW
@given(st.lists(row, min_size=1, max_size=12))
def test_first_per_key_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "k string, a string, b string, x double")
    got = sorted(
        (tuple(r) for r in first_per_key(df, ["k"], ascending_nulls_last(["a", "b", "x"])).collect()),
        key=str,
    )
    best = {}
    for r in rows:
        rank = tuple(_nulls_last(v) for v in r[1:])
        if r[0] not in best or rank < best[r[0]][0]:
            best[r[0]] = (rank, r)
    assert got == sorted((r for _, r in best.values()), key=str)


@SLOW
@given(st.lists(row, min_size=1, max_size=12), st.randoms())
def test_survivors_ignore_input_order(spark, rows, rnd):
    shuffled = list(rows)
    rnd.shuffle(shuffled)
    mbew = [{"SOURCE_SYSTEM_ERP": "ERP_A", "MANDT": a, "MATNR": k, "BWKEY": "V1", "VPRSV": b, "LAEPR": x}
            for k, a, b, x in rows]
    other = [{"SOURCE_SYSTEM_ERP": "ERP_A", "MANDT": a, "MATNR": k, "BWKEY": "V1", "VPRSV": b, "LAEPR": x}
             for k, a, b, x in shuffled]
    first = sorted(map(tuple, valuations(extract(spark, "mbew", mbew)).collect()), key=str)
    second = sorted(map(tuple, valuations(extract(spark, "mbew", other).repartition(3)).collect()), key=str)
    assert first == second


@SLOW
@given(st.lists(row, min_size=1, max_size=12))
def test_deduplication_is_idempotent(spark, rows):
    marc = extract(spark, "marc", [{"SOURCE_SYSTEM_ERP": "ERP_A", "MATNR": k, "WERKS": a or "W"} for k, a, _, _ in rows])
    once = sorted(map(tuple, material_plants(marc).collect()), key=str)
    again_input = extract(spark, "marc", [{"SOURCE_SYSTEM_ERP": s_, "MATNR": m, "WERKS": w} for s_, m, w in once])
    again = sorted(map(tuple, material_plants(again_input).collect()), key=str)
    assert once == again
