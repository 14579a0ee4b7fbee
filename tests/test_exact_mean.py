"""The fixed-point mean is the correctly rounded mean of the decimal values."""

from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from meterlake.operators.window_averages import exact_mean


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.one_of(st.none(), st.integers(-10**9, 10**9)), min_size=1, max_size=50))
def test_exact_mean(spark, values):
    rows = [(None if v is None else v / 1000,) for v in values]
    df = spark.createDataFrame(rows, "x double").repartition(3)
    got = df.agg(exact_mean("x", 3).alias("m")).first().m
    present = [v for v in values if v is not None]
    expected = float(Fraction(sum(present), 1000 * len(present))) if present else None
    assert got == expected
