"""Property tests: envelope round trips, float text and strict base64."""

import base64
import binascii

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from strideflow.operators import envelopes
from tests.builders import record, records_df

text = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), min_size=0, max_size=40)
score = st.one_of(st.none(), st.floats(width=32, allow_nan=False, allow_infinity=False))
rows = st.lists(st.tuples(text, text, score), min_size=1, max_size=60)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows)
def test_envelope_round_trip(spark, data):
    df = spark.createDataFrame(data, "set_key string, member string, score float")
    encoded = envelopes.encode_envelopes(df).collect()
    back = envelopes.envelope_entries(records_df(spark, [record(r["value"], i) for i, r in enumerate(encoded)]))
    got = sorted(((r["set_key"], r["member"], None if r["score"] is None else float(np.float32(r["score"])))
                  for r in back.collect()), key=repr)
    want = sorted(((k, m, None if s is None else float(np.float32(s))) for k, m, s in data), key=repr)
    assert got == want


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.floats(width=32, allow_nan=False, allow_infinity=False), min_size=1, max_size=300))
def test_float_text_is_numpys_shortest_text(spark, values):
    from strideflow.functions.codec import with_float_text

    df = spark.createDataFrame([(v,) for v in values], "f float")
    for r in with_float_text(df, "f", "t").collect():
        f32 = np.float32(r["f"])
        if f32 == 0:
            assert r["t"] in ("0.0", "-0.0")
            continue
        want = np.format_float_positional(f32, unique=True, trim="0")
        assert r["t"] == (want + "0" if want.endswith(".") else want)


def _python_strict(s):
    try:
        return base64.b64decode(s, validate=True).decode("utf-8")
    except (binascii.Error, UnicodeDecodeError, ValueError):
        return None


b64ish = st.text(alphabet="ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/=_-! \n", max_size=24)


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(b64ish, text.map(lambda t: base64.b64encode(t.encode()).decode())),
                min_size=1, max_size=300))
def test_strict_base64_matches_python(spark, values):
    from pyspark.sql import functions as F

    from strideflow.functions.codec import decode_base64_text

    df = spark.createDataFrame([(v,) for v in values], "s string")
    for r in df.select("s", decode_base64_text(F.col("s")).alias("t")).collect():
        assert r["t"] == _python_strict(r["s"]), r["s"]
