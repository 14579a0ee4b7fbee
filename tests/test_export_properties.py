"""CSV export then read-back is exact on generated text and doubles."""

import math
import tempfile
from datetime import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from meterlake.schemas import READING_COLUMNS, READINGS_TABLE_SCHEMA
from meterlake.sources.export import export_readings_csv, read_exported_readings

# Text a meter id or time field may carry, made up for the test: spaces,
# quotes, commas, backslashes and non-ASCII letters, never empty (an empty
# field is how a missing value is written).
text = st.one_of(
    st.none(),
    st.text(alphabet=st.sampled_from(list(' ,"\\;|~-_:+.Tabz019MTRßé中')), min_size=1, max_size=40),
)
number = st.one_of(st.none(), st.floats(allow_nan=False, allow_infinity=False))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(text, text, *[number] * 7), min_size=1, max_size=40))
def test_round_trip(spark, rows):
    full = [(*r, "src", i, datetime(2024, 1, 1)) for i, r in enumerate(rows)]
    df = spark.createDataFrame(full, READINGS_TABLE_SCHEMA)
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/csv"
    export_readings_csv(df.repartition(2), path, rows_per_file=7)
    back = read_exported_readings(spark, path).collect()

    def key(r):
        return tuple("\0" if v is None else (v.hex() if isinstance(v, float) else v) for v in r)

    assert sorted(map(key, back)) == sorted(map(key, df.select(*READING_COLUMNS).collect()))
    assert not any(isinstance(v, float) and math.isnan(v) for r in back for v in r)
