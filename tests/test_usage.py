"""Sliding counts on a history made up for the test, with gaps longer than a period."""

import datetime as dt
import random

from pulseboard.operators import usage


def test_periods_with_gaps(spark):
    rng = random.Random(2)
    days = sorted(rng.sample(range(200), 25))
    rows = [(rng.choice(["a", "b", "", None]), f"d{rng.randrange(6)}", f"s{rng.randrange(9)}", rng.choice(days)) for _ in range(120)]
    events = spark.createDataFrame(rows, "app_slug string, anonymous_id string, session_id string, n int")
    events = events.selectExpr("*", "timestamp_seconds(n * 86400L + 86399) AS received_at")
    last, want = max(n for *_, n in rows), set()
    for app in ("a", "b", "", None):
        for day in range(last + 1):
            counts = []
            for column in (1, 2):
                for period in usage.PERIODS:
                    counts.append(len({r[column] for r in rows if (app is None or r[0] == app) and day - period < r[3] <= day}))
            if counts[2]:
                want.add((app, dt.date(1970, 1, 1) + dt.timedelta(day), *counts))
    found = list(map(tuple, usage.rolling_usage(events).collect()))
    assert len(found) == len(want) and set(found) == want
    assert usage.rolling_usage(events.limit(0)).count() == 0
