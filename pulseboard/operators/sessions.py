"""Sessions, devices and delivery times over the event store."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from . import dims
from .metrics import for_app

HOUR_MICROS, DAY_MICROS = 3_600_000_000, 86_400_000_000


def session_timeline(events: DataFrame, steps: DataFrame, app: str | None = None) -> DataFrame:
    """Per session: first and last event time, number of events, and which funnel steps it reached.

    ``reached`` has a boolean per funnel step, in step order; steps count on
    their own, whatever their order in time.
    """
    reached = [F.coalesce(F.bool_or(F.col("event_type") == step), F.lit(False)) for _, step, _ in dims.funnel_steps(steps)]
    return for_app(events, app).groupBy("session_id").agg(
        F.min("timestamp").alias("first_event_at"), F.max("timestamp").alias("last_event_at"),
        F.count("*").alias("events"), F.array(*reached).alias("reached"),
    )


def ingest_lag(events: DataFrame) -> DataFrame:
    """Per app and UTC hour of receipt: how long events took from their own time to receipt, in seconds.

    Late values come from phones that were offline; ``ahead`` counts events
    dated a second or more after their receipt, from clocks that run fast.
    """
    received = F.unix_micros("received_at")
    lags = events.select(
        "app_slug", F.timestamp_micros(received - F.pmod(received, F.lit(HOUR_MICROS))).alias("received_hour"),
        ((received - F.unix_micros("timestamp")) / 1e6).alias("lag"),
    )

    def not_exceeded_by(share: float) -> Column:
        return F.expr(f"percentile_disc({share}) WITHIN GROUP (ORDER BY lag)")

    return lags.groupBy("app_slug", "received_hour").agg(
        F.count("*").alias("events"), F.min("lag").alias("min_sec"), not_exceeded_by(0.5).alias("p50_sec"),
        not_exceeded_by(0.9).alias("p90_sec"), not_exceeded_by(0.99).alias("p99_sec"), F.max("lag").alias("max_sec"),
        F.count_if(F.col("lag") <= -1).alias("ahead"),
    )


def device_retention(events: DataFrame, app: str | None = None) -> DataFrame:
    """Of the devices first seen on a day, how many were active again so many days later.

    Days are UTC days of receipt, as device clocks can be wrong.
    """
    day = F.floor(F.unix_micros("received_at") / DAY_MICROS).cast("int")
    active = for_app(events, app).select("anonymous_id", day.alias("day")).distinct()
    first = F.min("day").over(Window.partitionBy("anonymous_id"))
    counts = active.select(first.alias("first"), (F.col("day") - first).alias("days_since")).groupBy("first", "days_since").agg(
        F.count("*").alias("devices")
    )
    all_devices = F.max(F.when(F.col("days_since") == 0, F.col("devices"))).over(Window.partitionBy("first"))
    return counts.select(
        F.date_add(F.lit("1970-01-01").cast("date"), F.col("first")).alias("first_day"), "days_since", "devices",
        (F.col("devices") / all_devices * 100).alias("retained_pct"),
    )


def drop_off_guide(events: DataFrame, steps: DataFrame, app: str | None = None) -> DataFrame:
    """Sessions by the furthest funnel step they reached and the screen they were last seen on.

    A session that reached no step has ``step_no`` 0 and a null ``step``. Steps
    count on their own, whatever their order in time.
    """
    step_list = sorted(dims.funnel_steps(steps), reverse=True)
    step_no = F.coalesce(*(F.when(F.col("event_type") == step, no) for no, step, _ in step_list), F.lit(0))
    seen = F.when(F.col("screen_name").isNotNull(), F.struct("timestamp", "id", "screen_name"))
    furthest = for_app(events, app).where("session_id IS NOT NULL").groupBy("session_id").agg(
        F.max(step_no).cast("int").alias("step_no"), F.max(seen)["screen_name"].alias("last_screen")
    )
    step = F.coalesce(*(F.when(F.col("step_no") == no, F.lit(step)) for no, step, _ in step_list))
    return furthest.groupBy("step_no", "last_screen").agg(F.count("*").alias("sessions")).select(
        "step_no", step.alias("step"), "last_screen", "sessions"
    )


def screen_flow(events: DataFrame, app: str | None = None) -> DataFrame:
    """How often one screen follows another within a session: ``from_screen, to_screen, moves``.

    A session enters from null and leaves to null. Views are put in order hour
    by hour, and the hours of a session are then chained by their first and last
    screens, so that a session that never ends does not land in one task.
    """
    hour = F.floor(F.unix_micros("timestamp") / HOUR_MICROS)
    views = for_app(events, app).where(
        "event_type = 'screen_entered' AND screen_name IS NOT NULL AND session_id IS NOT NULL"
    ).select("session_id", hour.alias("hour"), "timestamp", "id", "screen_name")
    in_hour = Window.partitionBy("session_id", "hour").orderBy("timestamp", "id")
    placed = views.select(
        "session_id", "hour", "screen_name",
        F.lag("screen_name").over(in_hour).alias("before"), F.lead("screen_name").over(in_hour).alias("after"),
    )
    within = placed.where("after IS NOT NULL").select(F.col("screen_name").alias("from_screen"), F.col("after").alias("to_screen"))

    hours = placed.where("before IS NULL OR after IS NULL").groupBy("session_id", "hour").agg(
        F.max(F.when(F.col("before").isNull(), F.col("screen_name"))).alias("first"),
        F.max(F.when(F.col("after").isNull(), F.col("screen_name"))).alias("last"),
    )
    by_hour = Window.partitionBy("session_id").orderBy("hour")
    entered = F.struct(F.lag("last").over(by_hour).alias("from_screen"), F.col("first").alias("to_screen"))
    left = F.when(F.lead("first").over(by_hour).isNull(), F.struct(F.col("last").alias("from_screen"), F.lit(None).cast("string").alias("to_screen")))
    between = hours.select(F.array_compact(F.array(entered, left)).alias("moves")).select(F.inline("moves"))
    return within.unionAll(between).groupBy("from_screen", "to_screen").agg(F.count("*").alias("moves"))


# Equivalent SQL over the same tables, used by the tests.
DROP_OFF_GUIDE_SQL = """
WITH s AS (
  SELECT session_id, coalesce(max(step_no), 0)::INTEGER AS step_no,
         arg_max(screen_name, (timestamp, id)) FILTER (screen_name IS NOT NULL) AS last_screen
  FROM event_log LEFT JOIN funnel_steps ON step = event_type
  WHERE session_id IS NOT NULL GROUP BY session_id
)
SELECT step_no, step, last_screen, count(*) AS sessions FROM s LEFT JOIN funnel_steps USING (step_no) GROUP BY ALL
"""

SCREEN_FLOW_SQL = """
WITH v AS (
  SELECT screen_name, lag(screen_name) OVER w AS before, lead(screen_name) OVER w AS after
  FROM event_log WHERE event_type = 'screen_entered' AND screen_name IS NOT NULL AND session_id IS NOT NULL
  WINDOW w AS (PARTITION BY session_id ORDER BY timestamp, id)
), m AS (
  SELECT before AS from_screen, screen_name AS to_screen FROM v
  UNION ALL SELECT screen_name, NULL FROM v WHERE after IS NULL
)
SELECT from_screen, to_screen, count(*) AS moves FROM m GROUP BY ALL
"""

SESSION_TIMELINE_SQL = """
WITH s AS (
  SELECT session_id, min(timestamp) AS first_event_at, max(timestamp) AS last_event_at, count(*) AS events
  FROM event_log GROUP BY session_id
), r AS (
  SELECT session_id, list(reached ORDER BY step_no) AS reached FROM (
    SELECT session_id, step_no, bool_or(event_type = step) AS reached FROM event_log, funnel_steps GROUP BY ALL
  ) GROUP BY session_id
)
SELECT s.*, reached FROM s JOIN r USING (session_id)
"""

INGEST_LAG_SQL = """
WITH l AS (
  SELECT app_slug, date_trunc('hour', received_at) AS received_hour,
         (epoch_us(received_at) - epoch_us(timestamp)) / 1e6 AS lag
  FROM event_log
)
SELECT app_slug, received_hour, count(*) AS events, min(lag) AS min_sec, quantile_disc(lag, 0.5) AS p50_sec,
       quantile_disc(lag, 0.9) AS p90_sec, quantile_disc(lag, 0.99) AS p99_sec, max(lag) AS max_sec,
       count(*) FILTER (lag <= -1) AS ahead
FROM l GROUP BY ALL
"""

DEVICE_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT anonymous_id, CAST(received_at AS DATE) AS day FROM event_log),
f AS (SELECT anonymous_id, min(day) AS first_day FROM a GROUP BY 1),
c AS (
  SELECT first_day, CAST(day - first_day AS INT) AS days_since, count(*) AS devices
  FROM a JOIN f USING (anonymous_id) GROUP BY ALL
)
SELECT first_day, days_since, devices,
       devices / max(devices) FILTER (days_since = 0) OVER (PARTITION BY first_day) * 100 AS retained_pct
FROM c
"""
