"""Dashboard metrics over the event store, for one app or for all apps.

Each function takes the event DataFrame and an optional app; ``None`` or ``""``
means all apps. Sessions and devices are counted exactly and bytewise, never
qualified by app.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import ms_to_seconds_1dp
from . import dims


def for_app(events: DataFrame, app: str | None = None) -> DataFrame:
    """Rows of one app (exact, bytewise match), or every row when ``app`` is empty."""
    if app is None or app == "":
        return events
    return events.where(F.col("app_slug") == F.lit(app))


def total_events(events: DataFrame, app: str | None = None) -> DataFrame:
    return for_app(events, app).agg(F.count(F.lit(1)).alias("total"))


def unique_sessions(events: DataFrame, app: str | None = None) -> DataFrame:
    return for_app(events, app).agg(F.count_distinct("session_id").alias("sessions"))


def unique_users(events: DataFrame, app: str | None = None) -> DataFrame:
    """Distinct devices (``anonymous_id``), not signed-in users."""
    return for_app(events, app).agg(F.count_distinct("anonymous_id").alias("users"))


def kpi_summary(events: DataFrame, app: str | None = None) -> DataFrame:
    """Events, sessions and devices in one aggregate over one scan."""
    return for_app(events, app).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_distinct("session_id").alias("sessions"),
        F.count_distinct("anonymous_id").alias("users"),
    )


def events_by_type(events: DataFrame, app: str | None = None) -> DataFrame:
    """Count per event type, errors included; count descending, then name."""
    return (
        for_app(events, app)
        .groupBy("event_type")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), F.asc("event_type"))
    )


def screen_exits(events: DataFrame) -> DataFrame:
    """Screen-exit rows that carry both a screen name and a duration."""
    return events.where(
        (F.col("event_type") == "screen_exited") & F.col("screen_name").isNotNull() & F.col("duration_ms").isNotNull()
    )


def screen_time(events: DataFrame, app: str | None = None) -> DataFrame:
    """Average seconds and views per screen; avg_sec descending, then name."""
    return (
        screen_exits(for_app(events, app))
        .groupBy("screen_name")
        .agg(ms_to_seconds_1dp(F.avg("duration_ms")).alias("avg_sec"), F.count(F.lit(1)).alias("views"))
        .orderBy(F.desc("avg_sec"), F.asc("screen_name"))
    )


def funnel(events: DataFrame, steps: DataFrame, app: str | None = None, step_list=None) -> DataFrame:
    """Distinct sessions per funnel step, each step counted on its own, zero-filled.

    The step names become a literal IN filter, so the Parquet scan only reads
    row groups that can hold funnel events. ``step_list`` skips reading
    ``steps`` again when the caller already has it.
    """
    step_list = step_list or dims.funnel_steps(steps)
    names = [s for _, s, _ in step_list]
    counts = (
        for_app(events, app)
        .where(F.col("event_type").isin(names))
        .groupBy("event_type")
        .agg(F.count_distinct("session_id").alias("sessions"))
    )
    grid = events.sparkSession.range(1).select(F.inline(dims.steps_literal(step_list))).drop("label")
    return (
        grid.join(counts, grid.step == counts.event_type, "left")
        .select("step_no", "step", F.coalesce("sessions", F.lit(0)).cast("bigint").alias("sessions"))
        .orderBy("step_no")
    )


def conversion(events: DataFrame, steps: DataFrame, app: str | None = None) -> DataFrame:
    """Sessions with the last funnel step over all sessions, as a percentage."""
    step_list = dims.funnel_steps(steps)
    last_step = step_list[-1][1]
    return (
        for_app(events, app)
        .agg(
            F.count_distinct("session_id").alias("sessions"),
            F.count_distinct(F.when(F.col("event_type") == last_step, F.col("session_id"))).alias("purchase_sessions"),
        )
        .select("sessions", "purchase_sessions", conversion_rate("purchase_sessions", "sessions"))
    )


def conversion_rate(purchase_col: str, sessions_col: str):
    return (
        F.when(F.col(sessions_col) > 0, F.col(purchase_col).cast("double") / F.col(sessions_col) * 100)
        .otherwise(F.lit(0.0))
        .alias("conversion_rate")
    )


def newest_ids_from(events: DataFrame, n: int) -> int | None:
    """Smallest id among the ``n`` largest, read from the ``id`` column alone."""
    return events.select("id").orderBy(F.desc("id")).limit(n).agg(F.min("id")).first()[0]


def recent_events(events: DataFrame, app: str | None = None, n: int = 100) -> DataFrame:
    """The ``n`` rows that arrived last (largest id), newest first.

    The cut-off id is found from the ``id`` column alone and then applied as a
    literal filter, which Parquet pushes down: appends hold only newer ids, so
    files and row groups of older data are skipped instead of read in full.
    """
    selected = for_app(events, app)
    cutoff = newest_ids_from(selected, n)
    if cutoff is not None:
        selected = selected.where(F.col("id") >= F.lit(cutoff))
    return selected.orderBy(F.desc("id")).limit(n)


def list_apps(events: DataFrame) -> DataFrame:
    """Every non-null app in the store, ascending; never narrowed by an app filter."""
    return events.where(F.col("app_slug").isNotNull()).select("app_slug").distinct().orderBy("app_slug")


# Equivalent SQL over the same tables for each metric, used by the tests.
TOTAL_EVENTS_SQL = "SELECT count(*)::BIGINT AS total FROM event_log"
UNIQUE_SESSIONS_SQL = "SELECT count(DISTINCT session_id)::BIGINT AS sessions FROM event_log"
UNIQUE_USERS_SQL = "SELECT count(DISTINCT anonymous_id)::BIGINT AS users FROM event_log"
KPI_SUMMARY_SQL = """
SELECT count(*)::BIGINT AS total, count(DISTINCT session_id)::BIGINT AS sessions,
       count(DISTINCT anonymous_id)::BIGINT AS users
FROM event_log"""
EVENTS_BY_TYPE_SQL = "SELECT event_type, count(*)::BIGINT AS count FROM event_log GROUP BY event_type"
SCREEN_TIME_SQL = """
SELECT screen_name,
       sign(avg(duration_ms)) * floor(abs(avg(duration_ms)) / 100 + 0.5) / 10 AS avg_sec,
       count(*)::BIGINT AS views
FROM event_log
WHERE event_type = 'screen_exited' AND screen_name IS NOT NULL AND duration_ms IS NOT NULL
GROUP BY screen_name"""
FUNNEL_SQL = """
SELECT s.step_no::INT AS step_no, s.step, count(DISTINCT e.session_id)::BIGINT AS sessions
FROM funnel_steps s LEFT JOIN event_log e ON e.event_type = s.step
GROUP BY s.step_no, s.step"""
CONVERSION_SQL = """
SELECT count(DISTINCT session_id)::BIGINT AS sessions,
       count(DISTINCT CASE WHEN event_type = (SELECT step FROM funnel_steps ORDER BY step_no DESC LIMIT 1)
                           THEN session_id END)::BIGINT AS purchase_sessions,
       CASE WHEN count(DISTINCT session_id) > 0
            THEN count(DISTINCT CASE WHEN event_type = (SELECT step FROM funnel_steps ORDER BY step_no DESC LIMIT 1)
                                     THEN session_id END)::DOUBLE / count(DISTINCT session_id) * 100
            ELSE 0.0 END AS conversion_rate
FROM event_log"""
RECENT_EVENTS_SQL = "SELECT * FROM event_log ORDER BY id DESC LIMIT 100"
LIST_APPS_SQL = "SELECT DISTINCT app_slug FROM event_log WHERE app_slug IS NOT NULL"
FOR_APP_SQL = "SELECT * FROM event_log"
