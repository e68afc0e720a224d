"""Text and number helpers against plain Python on generated input."""

import datetime as dt
import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pulseboard.functions.json import PLAIN_DECIMAL
from pulseboard.functions.text import iso_utc, labelize, ms_to_seconds_1dp

NAMES = st.text(alphabet=st.sampled_from(list("abcxyzABZ019_- .üé注")), max_size=12)
SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))
# Spark writes the very end of a text \z, Python \Z.
DECIMAL_IN_PYTHON = PLAIN_DECIMAL.replace(r"\z", r"\Z")


def py_labelize(text):
    return re.sub(r"(?<![A-Za-z0-9])[a-z]", lambda m: m.group(0).upper(), text.replace("_", " "))


@SETTINGS
@given(st.lists(NAMES, min_size=1, max_size=20))
def test_labelize_matches_the_rule(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = [r.label for r in df.select(labelize(F.col("name")).alias("label")).collect()]
    assert got == [py_labelize(n) for n in names]


@SETTINGS
@given(st.lists(st.integers(min_value=-62_135_596_800_000, max_value=253_402_300_799_999), min_size=1, max_size=20))
def test_iso_utc_matches_python(spark, millis):
    df = spark.createDataFrame([(m,) for m in millis], "ms bigint")
    got = [r.iso for r in df.select(iso_utc(F.timestamp_millis("ms")).alias("iso")).collect()]
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    want = []
    for m in millis:
        t = epoch + dt.timedelta(milliseconds=m)
        want.append(f"{t.year:04d}-{t.month:02d}-{t.day:02d}T{t.hour:02d}:{t.minute:02d}:{t.second:02d}.{t.microsecond // 1000:03d}Z")
    assert got == want


@SETTINGS
@given(st.lists(st.integers(min_value=-10_000_000, max_value=10_000_000), min_size=1, max_size=20))
def test_seconds_round_half_away_from_zero(spark, values):
    df = spark.createDataFrame([(float(v),) for v in values], "ms double")
    got = [r.s for r in df.select(ms_to_seconds_1dp(F.col("ms")).alias("s")).collect()]
    for v, s in zip(values, got):
        tenths = math.floor(abs(v) / 100 + 0.5)
        assert s == math.copysign(tenths, v) / 10 or (v == 0 and s == 0)


@SETTINGS
@given(st.lists(st.one_of(st.from_regex(DECIMAL_IN_PYTHON, fullmatch=True), st.text(max_size=6)), min_size=1, max_size=20))
def test_plain_decimal_text_is_a_number(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.ok for r in df.select(F.col("t").rlike(PLAIN_DECIMAL).alias("ok")).collect()]
    for text, ok in zip(texts, got):
        if ok:
            float(text)
        assert ok == bool(re.fullmatch(DECIMAL_IN_PYTHON, text))
