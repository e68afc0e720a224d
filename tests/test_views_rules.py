"""Event detail and property views against a plain-Python statement of their rules."""

import datetime as dt
import json
import math
import os
import re

import duckdb
import pytest

from pulseboard import jobs
from pulseboard.functions.text import labelize
from pulseboard.operators.views import DETAIL_FIELDS


def py_labelize(text):
    spaced = text.replace("_", " ")
    return re.sub(r"(?<![A-Za-z0-9])[a-z]", lambda m: m.group(0).upper(), spaced)


def py_seconds(ms):
    if ms is None:
        return None
    sign = (ms > 0) - (ms < 0)
    return sign * math.floor(abs(ms) / 100 + 0.5) / 10


def py_iso(ts):
    ts = ts.astimezone(dt.timezone.utc)
    return ts.strftime("%Y-%m-%dT%H:%M:%S.") + f"{ts.microsecond // 1000:03d}Z"


def expected_details(row):
    user_type = "User" if row["user_id"] else "Guest"
    seconds = py_seconds(row["duration_ms"])
    values = [
        py_iso(row["timestamp"]), row["app_slug"], row["event_type"], row["screen_name"],
        None if seconds is None else f"{seconds:.1f}s", user_type, row["user_id"], row["anonymous_id"],
        row["session_id"], row["platform"], row["app_version"], row["os_version"],
    ]
    title = py_labelize(row["event_type"])
    return {
        (row["event_id"], no): (title, label, value)
        for (no, label), value in zip(DETAIL_FIELDS, values)
        if value is not None and value != ""
    }


def display(v):
    if v is None or v == "":
        return None
    if isinstance(v, bool):
        return "Yes" if v else "No"
    if isinstance(v, str):
        return v
    return json.dumps(v)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def _event_rows(data_dir):
    con = duckdb.connect()
    cur = con.execute(f"SELECT * FROM read_parquet('{data_dir}/event_log.parquet')")
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


def test_event_details(spark, data_dir):
    expected = {}
    for row in _event_rows(data_dir):
        expected.update(expected_details(row))
    got = {(r.event_id, r.field_no): (r.title, r.field, r.value) for r in jobs.event_details(spark, data_dir).collect()}
    assert got == expected


def test_event_properties(spark, data_dir):
    expected = {}
    for row in _event_rows(data_dir):
        try:
            props = json.loads(row["properties"]) if row["properties"] is not None else None
        except ValueError:
            props = None
        if isinstance(props, dict):
            for key, value in props.items():
                expected[(row["event_id"], key)] = (py_labelize(key), value)
    got = {(r.event_id, r.key): (r.label, r.value) for r in jobs.event_properties(spark, data_dir).collect()}
    assert set(got) == set(expected)
    for k, (label, value) in expected.items():
        got_label, got_value = got[k]
        assert got_label == label
        if isinstance(value, (dict, list)):
            assert json.loads(got_value) == value
        elif isinstance(value, (int, float)) and not isinstance(value, bool):
            assert float(got_value) == float(value)
        else:
            assert got_value == display(value)


def test_labelize_examples(spark):
    # Made-up keys covering case, digits, dashes and a non-ASCII letter.
    names = ["item_ID", "2fa_ok", "promo-code", "orderTotal", "über_x", "a__b", " lead", "view_item_list"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = [r.label for r in df.select(labelize(df.name).alias("label")).collect()]
    assert got == [py_labelize(n) for n in names]
    assert got[:4] == ["Item ID", "2fa Ok", "Promo-Code", "OrderTotal"]
