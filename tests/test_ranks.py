"""Exact ranks without gathering: compared with sorting in Python."""

from __future__ import annotations

import math
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from shopkeep.operators.ranks import exact_medians, nearest_rank, values_at_ranks


def _median(xs):
    xs = sorted(xs)
    n = len(xs)
    return (xs[(n - 1) // 2] + xs[n // 2]) / 2


def test_medians_per_group_with_duplicates_and_nulls(spark):
    rnd = random.Random(3)
    rows = []
    for g in range(5):
        for _ in range(rnd.randint(1, 400)):
            rows.append((f"g{g}", rnd.choice([None, float(rnd.randint(0, 20)), rnd.random()])))
    rows.append(("empty", None))
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: (r["median"], r["values"]) for r in exact_medians(df, "v", ["g"]).collect()}
    for g in {r[0] for r in rows}:
        xs = [v for k, v in rows if k == g and v is not None]
        if not xs:
            assert g not in got
        else:
            assert got[g][1] == len(xs)
            assert math.isclose(got[g][0], _median(xs))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(min_value=-50, max_value=50), min_size=1, max_size=300))
def test_nearest_rank_quantiles(spark, xs):
    df = spark.createDataFrame([(float(x),) for x in xs], "v double")
    probs = (0.01, 0.25, 0.5, 0.99)
    got = {r["target"]: r["value"] for r in
           values_at_ranks(df, "v", [(str(p), p, nearest_rank(p)) for p in probs]).collect()}
    s = sorted(xs)
    for p in probs:
        k = max(1, math.ceil(round(p * len(s), 9)))
        assert got[str(p)] == s[k - 1]


def test_ranks_are_exact_however_many_passes_they_take(spark):
    rnd = random.Random(8)
    shapes = {"even": lambda: rnd.random(), "ties": lambda: rnd.choice([1.0, 1.0, 1.0, 2.0, rnd.random()]),
              "wide": lambda: rnd.choice([-1, 1]) * 10.0 ** rnd.randint(-300, 300), "few": lambda: float(rnd.randint(0, 3)),
              "ends": lambda: rnd.choice([-math.inf, math.inf, 0.0, 5e-324])}
    rows = [(name, draw()) for name, draw in shapes.items() for _ in range(6000)]
    targets = [(str(p), p, nearest_rank(p)) for p in (0.0001, 0.25, 0.5, 0.7501, 1.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    want = {(name, label): sorted(v for g, v in rows if g == name)[rank(6000) - 1] for name in shapes for label, _, rank in targets}
    for few in (True, False):
        got = values_at_ranks(df, "v", targets, ["g"], few_groups=few, sort_up_to=3)
        assert {(r.g, r.target): r.value for r in got.collect()} == want
    whole = sorted(v for _, v in rows)
    got = values_at_ranks(df, "v", targets, sort_up_to=3)
    assert {r.target: r.value for r in got.collect()} == {label: whole[rank(len(rows)) - 1] for label, _, rank in targets}
