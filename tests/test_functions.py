"""Column functions against Python's own arithmetic, on generated values."""

from __future__ import annotations

from decimal import Decimal, InvalidOperation

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from crease.functions import lenient_int, python_round_1

SETTINGS = settings(max_examples=15, deadline=None)


@SETTINGS
@given(
    st.lists(st.floats(min_value=0, max_value=1e7, allow_nan=False), min_size=1, max_size=200),
    st.lists(st.tuples(st.integers(0, 10**6), st.integers(1, 10**4)), min_size=1, max_size=200),
)
def test_python_round_1_matches_python(spark, floats, fractions):
    values = floats + [a / b for a, b in fractions] + [k / 20 for k in range(0, 400)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(python_round_1(F.col("x"))).collect()]
    assert got == [round(v, 1) for v in values]


def _truncated(text: str, bits: int):
    if text.strip() == "":
        return None
    try:
        v = int(Decimal(text.strip()))
    except (InvalidOperation, ValueError):
        return None
    return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None


numbers = st.one_of(
    st.integers(-(2**40), 2**40).map(str),
    st.decimals(min_value=-10**12, max_value=10**12, places=3, allow_nan=False).map(str),
    st.decimals(min_value=-100, max_value=100, places=14, allow_nan=False).map(lambda d: f"{d:f}"),
    st.integers(-1000, 1000).map(lambda i: f"{i}.0"),
    st.sampled_from(["NA", "", "abc", "4.0", "4.7", "-4.7", "4.9999999999", "-0.99999999999", "1e3", " 7 "]),
)


@SETTINGS
@given(st.lists(numbers, min_size=1, max_size=200))
def test_lenient_int_truncates_toward_zero(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    row = df.select(lenient_int("t").alias("i"), lenient_int("t", "bigint").alias("l")).collect()
    assert [r.i for r in row] == [_truncated(t, 32) for t in texts]
    assert [r.l for r in row] == [_truncated(t, 64) for t in texts]
