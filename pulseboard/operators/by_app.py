"""Dashboard metrics for every app at once, grouped by ``app_slug``.

Each result equals the single-app metric for that app. Rows with a null app
belong to no app. Distinct counts are planned by Spark as a two-level
aggregation, first on ``(app_slug, key)`` and then on ``app_slug``, with partial
aggregation before each shuffle, so a hot app does not land whole in one task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import ms_to_seconds_1dp
from . import dims
from .metrics import conversion_rate, screen_exits
from .views import (
    category_breakdown_of,
    category_totals_of,
    non_error_type_counts,
    with_funnel_percentages,
)

APP = "app_slug"

#: Up to this many rows per group Spark limits each group before the shuffle by itself.
GROUP_LIMIT_ROWS = 1000
GROUP_PARTS = 256


def with_app(events: DataFrame) -> DataFrame:
    return events.where(F.col(APP).isNotNull())


def kpis_by_app(events: DataFrame) -> DataFrame:
    return with_app(events).groupBy(APP).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_distinct("session_id").alias("sessions"),
        F.count_distinct("anonymous_id").alias("users"),
    )


def events_by_type_by_app(events: DataFrame) -> DataFrame:
    return with_app(events).groupBy(APP, "event_type").agg(F.count(F.lit(1)).alias("count"))


def screen_time_by_app(events: DataFrame) -> DataFrame:
    return (
        screen_exits(with_app(events))
        .groupBy(APP, "screen_name")
        .agg(ms_to_seconds_1dp(F.avg("duration_ms")).alias("avg_sec"), F.count(F.lit(1)).alias("views"))
    )


def funnel_by_app(events: DataFrame, steps: DataFrame) -> DataFrame:
    """Six zero-filled step rows per app: distinct sessions per (app, step)."""
    step_list = dims.funnel_steps(steps)
    names = [s for _, s, _ in step_list]
    counts = (
        with_app(events)
        .where(F.col("event_type").isin(names))
        .groupBy(APP, "event_type")
        .agg(F.count_distinct("session_id").alias("sessions"))
    )
    apps = with_app(events).select(APP).distinct()
    grid = apps.select(APP, F.inline(dims.steps_literal(step_list))).drop("label")
    return grid.join(
        counts, (grid[APP] == counts[APP]) & (grid.step == counts.event_type), "left"
    ).select(grid[APP], "step_no", "step", F.coalesce("sessions", F.lit(0)).cast("bigint").alias("sessions"))


def conversion_by_app(events: DataFrame, steps: DataFrame) -> DataFrame:
    last_step = dims.funnel_steps(steps)[-1][1]
    return (
        with_app(events)
        .groupBy(APP)
        .agg(
            F.count_distinct("session_id").alias("sessions"),
            F.count_distinct(F.when(F.col("event_type") == last_step, F.col("session_id"))).alias("purchase_sessions"),
        )
        .select(APP, "sessions", "purchase_sessions", conversion_rate("purchase_sessions", "sessions"))
    )


def funnel_percentages_by_app(events: DataFrame, steps: DataFrame) -> DataFrame:
    return with_funnel_percentages(funnel_by_app(events, steps), steps, [APP])


def category_totals_by_app(events: DataFrame, taxonomy: DataFrame, errors: DataFrame) -> DataFrame:
    counts = non_error_type_counts(with_app(events), errors, [APP])
    return category_totals_of(counts, taxonomy, [APP])


def category_breakdown_by_app(events: DataFrame, taxonomy: DataFrame, errors: DataFrame) -> DataFrame:
    counts = non_error_type_counts(with_app(events), errors, [APP])
    return category_breakdown_of(counts, taxonomy, [APP])


def error_counts_by_app(events: DataFrame, errors: DataFrame) -> DataFrame:
    return (
        dims.keep_error_types(with_app(events), errors)
        .groupBy(APP, "event_type")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def latest_per_group(events: DataFrame, keys: list[str], n: int) -> DataFrame:
    """The ``n`` rows with the largest id per group.

    ``row_number() <= n`` is planned as a window group limit: every map task
    keeps only its own top ``n`` per group before the shuffle, so a hot group
    moves at most ``n`` rows per task. Spark plans no such limit for a large
    ``n``; then each group is first cut in parts, so that no task sorts a whole
    hot group.
    """
    if n > GROUP_LIMIT_ROWS:
        parts = events.withColumn("part__", F.pmod(F.xxhash64("id"), F.lit(GROUP_PARTS)))
        events = _newest(parts, [*keys, "part__"], n).drop("part__")
    return _newest(events, keys, n)


def _newest(events: DataFrame, keys: list[str], n: int) -> DataFrame:
    newest = Window.partitionBy(*keys).orderBy(F.desc("id"))
    return events.withColumn("rank__", F.row_number().over(newest)).where(F.col("rank__") <= n).drop("rank__")


def recent_events_by_app(events: DataFrame, n: int = 100) -> DataFrame:
    return latest_per_group(with_app(events), [APP], n)


# Relative standard error of the approximate distinct counts; 0.01 keeps a
# 5 % tolerance five standard errors away.
APPROX_RSD = 0.01


def approx_unique_users_by_app(events: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """HyperLogLog++ estimate of distinct devices per app, one pass, no distinct shuffle."""
    return with_app(events).groupBy(APP).agg(
        F.approx_count_distinct("anonymous_id", rsd).cast("double").alias("users_estimate")
    )


def approx_unique_sessions_by_app(events: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    return with_app(events).groupBy(APP).agg(
        F.approx_count_distinct("session_id", rsd).cast("double").alias("sessions_estimate")
    )


def approx_funnel_by_app(events: DataFrame, steps: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    step_list = dims.funnel_steps(steps)
    names = [s for _, s, _ in step_list]
    counts = (
        with_app(events)
        .where(F.col("event_type").isin(names))
        .groupBy(APP, "event_type")
        .agg(F.approx_count_distinct("session_id", rsd).alias("estimate"))
    )
    apps = with_app(events).select(APP).distinct()
    grid = apps.select(APP, F.inline(dims.steps_literal(step_list))).drop("label")
    return grid.join(
        counts, (grid[APP] == counts[APP]) & (grid.step == counts.event_type), "left"
    ).select(
        grid[APP], "step_no", "step", F.coalesce("estimate", F.lit(0)).cast("double").alias("sessions_estimate")
    )


# Equivalent SQL over the same tables for each per-app metric, used by the tests.
KPIS_BY_APP_SQL = """
SELECT app_slug, count(*)::BIGINT AS total, count(DISTINCT session_id)::BIGINT AS sessions,
       count(DISTINCT anonymous_id)::BIGINT AS users
FROM event_log WHERE app_slug IS NOT NULL GROUP BY app_slug"""
EVENTS_BY_TYPE_BY_APP_SQL = """
SELECT app_slug, event_type, count(*)::BIGINT AS count
FROM event_log WHERE app_slug IS NOT NULL GROUP BY app_slug, event_type"""
SCREEN_TIME_BY_APP_SQL = """
SELECT app_slug, screen_name,
       sign(avg(duration_ms)) * floor(abs(avg(duration_ms)) / 100 + 0.5) / 10 AS avg_sec,
       count(*)::BIGINT AS views
FROM event_log
WHERE app_slug IS NOT NULL AND event_type = 'screen_exited' AND screen_name IS NOT NULL AND duration_ms IS NOT NULL
GROUP BY app_slug, screen_name"""
_FUNNEL_GRID_SQL = """
SELECT a.app_slug, s.step_no::INTEGER AS step_no, s.step, s.label,
       (SELECT count(DISTINCT e.session_id) FROM event_log e
        WHERE e.app_slug = a.app_slug AND e.event_type = s.step)::BIGINT AS sessions
FROM (SELECT DISTINCT app_slug FROM event_log WHERE app_slug IS NOT NULL) a, funnel_steps s"""
FUNNEL_BY_APP_SQL = f"SELECT app_slug, step_no, step, sessions FROM ({_FUNNEL_GRID_SQL})"
CONVERSION_BY_APP_SQL = """
WITH c AS (
  SELECT app_slug, count(DISTINCT session_id)::BIGINT AS sessions,
         count(DISTINCT CASE WHEN event_type = (SELECT step FROM funnel_steps ORDER BY step_no DESC LIMIT 1)
                             THEN session_id END)::BIGINT AS purchase_sessions
  FROM event_log WHERE app_slug IS NOT NULL GROUP BY app_slug
)
SELECT app_slug, sessions, purchase_sessions,
       CASE WHEN sessions > 0 THEN purchase_sessions::DOUBLE / sessions * 100 ELSE 0.0 END AS conversion_rate
FROM c"""
FUNNEL_PERCENTAGES_BY_APP_SQL = f"""
WITH f AS ({_FUNNEL_GRID_SQL}),
m AS (SELECT app_slug, greatest(max(sessions), 1) AS mx, arg_min(sessions, step_no) AS first_step
      FROM f GROUP BY app_slug)
SELECT f.app_slug, step_no, step, label, sessions,
       floor(sessions::DOUBLE / CASE WHEN first_step = 0 THEN mx ELSE first_step END * 100 + 0.5)::INTEGER AS pct_of_top,
       floor(sessions::DOUBLE / mx * 100 + 0.5)::INTEGER AS pct_of_max
FROM f JOIN m ON f.app_slug = m.app_slug"""
_CATEGORIZED_BY_APP_SQL = """
SELECT e.app_slug, e.event_type, coalesce(t.category, 'Other') AS category,
       coalesce(t.category_no, 8)::INTEGER AS category_no
FROM event_log e LEFT JOIN event_taxonomy t ON t.event_type = e.event_type
WHERE e.app_slug IS NOT NULL AND e.event_type NOT IN (SELECT event_type FROM error_types)"""
CATEGORY_TOTALS_BY_APP_SQL = f"""
SELECT app_slug, category_no, category, count(DISTINCT event_type)::BIGINT AS n_types, count(*)::BIGINT AS total
FROM ({_CATEGORIZED_BY_APP_SQL}) GROUP BY app_slug, category_no, category"""
CATEGORY_BREAKDOWN_BY_APP_SQL = f"""
SELECT app_slug, category_no, category,
       row_number() OVER (PARTITION BY app_slug, category_no ORDER BY count DESC, event_type)::INTEGER AS position,
       event_type, count
FROM (SELECT app_slug, category_no, category, event_type, count(*)::BIGINT AS count
      FROM ({_CATEGORIZED_BY_APP_SQL}) GROUP BY app_slug, category_no, category, event_type)"""
ERROR_COUNTS_BY_APP_SQL = """
SELECT app_slug, event_type, count(*)::BIGINT AS count FROM event_log
WHERE app_slug IS NOT NULL AND event_type IN (SELECT event_type FROM error_types)
GROUP BY app_slug, event_type"""
RECENT_EVENTS_BY_APP_SQL = """
SELECT * FROM event_log WHERE app_slug IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY app_slug ORDER BY id DESC) <= 100"""
