"""The dashboard statistics snapshot: every panel in one row.

All parts are computed from one DataFrame of the store, whose file listing is
fixed when it is created, so they describe one and the same store state. Each
part is a small aggregate (per type, per screen, per funnel step, the latest
ids); the parts are stacked and folded into one row per scope by a single
aggregate that sorts each list by its presentation keys.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schema
from ..functions.text import iso_utc, ms_to_seconds_1dp
from ..operators import by_app, dims
from ..operators.metrics import for_app, recent_events, screen_exits
from ..sources.literal import rows_df

RECENT_N = 100

ALL_APPS_SCHEMA = T.StructType(
    [T.StructField("is_all", T.BooleanType()), T.StructField("app_slug", T.StringType()), T.StructField("part", T.StringType())]
)


def _ordered(part: str, sort_key, value):
    """Values of one part's rows, in presentation order (ascending ``sort_key``)."""
    picked = F.collect_list(F.when(F.col("part") == part, F.struct(sort_key.alias("k"), value.alias("v"))))
    return F.transform(F.sort_array(picked), lambda x: x["v"])


def snapshot_parts(
    events: DataFrame,
    last_step: str,
    step_names: list[str],
    keys: list[str],
    recent_n: int,
    app_source: DataFrame | None = None,
) -> DataFrame:
    """Stacked rows of every snapshot part per scope (``keys``), tagged by ``part``.

    With ``app_source`` (single scope only) the distinct apps of that table are
    stacked too, so the app list folds into the same aggregate.
    """
    kpi = events.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_distinct("session_id").alias("sessions"),
        F.count_distinct("anonymous_id").alias("users"),
        F.count_distinct(F.when(F.col("event_type") == last_step, F.col("session_id"))).alias("purchase_sessions"),
    )
    types = events.groupBy(*keys, "event_type").agg(F.count(F.lit(1)).alias("count"))
    screens = (
        screen_exits(events)
        .groupBy(*keys, "screen_name")
        .agg(ms_to_seconds_1dp(F.avg("duration_ms")).alias("avg_sec"), F.count(F.lit(1)).alias("views"))
    )
    funnel = (
        events.where(F.col("event_type").isin(step_names))
        .groupBy(*keys, F.col("event_type").alias("step"))
        .agg(F.count_distinct("session_id").alias("step_sessions"))
    )
    latest = events.select(*keys, "id", "event_id")
    recent = by_app.latest_per_group(latest, keys, recent_n) if keys else latest.orderBy(F.desc("id")).limit(recent_n)
    parts = [("kpi", kpi), ("type", types), ("screen", screens), ("funnel", funnel), ("recent", recent)]
    if app_source is not None:
        parts.append(("app", by_app.with_app(app_source).select(F.col("app_slug").alias("app_name")).distinct()))
    stacked = None
    for name, part in parts:
        tagged = part.withColumn("part", F.lit(name))
        stacked = tagged if stacked is None else stacked.unionByName(tagged, allowMissingColumns=True)
    return stacked


def fold_parts(
    stacked: DataFrame, step_names: list[str], keys: list[str], recent_field: str, with_apps: bool = False
) -> DataFrame:
    """One snapshot row per scope from the stacked parts (without the app list)."""
    folded = stacked.groupBy(*keys).agg(
        F.max("total").alias("total"),
        F.max("sessions").alias("sessions"),
        F.max("users").alias("users"),
        F.max("purchase_sessions").alias("purchase_sessions"),
        _ordered("type", F.struct((-F.col("count")).alias("a"), F.col("event_type").alias("b")),
                 F.struct("event_type", "count")).alias("types__"),
        _ordered("screen", F.struct((-F.col("avg_sec")).alias("a"), F.col("screen_name").alias("b")),
                 F.struct("screen_name", "avg_sec", "views")).alias("screens__"),
        F.collect_list(F.when(F.col("part") == "funnel", F.struct("step", "step_sessions"))).alias("funnel__"),
        _ordered("recent", -F.col("id"), F.col(recent_field)).alias("recent__"),
        *([F.sort_array(F.collect_list(F.when(F.col("part") == "app", F.col("app_name")))).alias("apps")]
          if with_apps else []),
    )
    funnel_names = F.array(*[F.lit(s) for s in step_names])

    def step_count(step):
        hit = F.filter(F.col("funnel__"), lambda x: x["step"] == step)
        return F.coalesce(F.try_element_at(hit, F.lit(1))["step_sessions"], F.lit(0)).cast("bigint")

    sessions = F.coalesce("sessions", F.lit(0)).cast("bigint")
    purchases = F.coalesce("purchase_sessions", F.lit(0)).cast("bigint")
    return folded.select(
        *keys,
        F.coalesce("total", F.lit(0)).cast("bigint").alias("total"),
        sessions.alias("sessions"),
        F.coalesce("users", F.lit(0)).cast("bigint").alias("users"),
        F.col("types__.event_type").alias("type_names"),
        F.col("types__.count").cast("array<bigint>").alias("type_counts"),
        F.col("screens__.screen_name").alias("screen_names"),
        F.col("screens__.avg_sec").cast("array<double>").alias("screen_avg_sec"),
        F.col("screens__.views").cast("array<bigint>").alias("screen_views"),
        funnel_names.alias("funnel_names"),
        F.transform(funnel_names, step_count).alias("funnel_sessions"),
        purchases.alias("purchase_sessions"),
        F.when(sessions > 0, purchases.cast("double") / sessions * 100).otherwise(F.lit(0.0)).alias("conversion_rate"),
        F.col("recent__").alias("recent_" + recent_field + "s"),
        *(["apps"] if with_apps else []),
    )


def app_list(events: DataFrame) -> DataFrame:
    """One row: every non-null app of the whole store, ascending."""
    apps = by_app.with_app(events).select("app_slug").distinct()
    return apps.agg(F.sort_array(F.collect_list("app_slug")).alias("apps"))


def _with_apps(rows: DataFrame, events: DataFrame) -> DataFrame:
    # app_list is a global aggregate: exactly one row, so every snapshot row
    # is emitted once with the app list attached (a broadcast of one row).
    return rows.crossJoin(F.broadcast(app_list(events)))


def stats_snapshot(
    events: DataFrame, steps: DataFrame, app: str | None = None, recent_n: int = RECENT_N, recent_field: str = "id"
) -> DataFrame:
    """The whole dashboard snapshot for one app or all apps, in one row.

    ``recent_field`` picks what identifies the latest events (``id`` or
    ``event_id``). The app list always covers the whole store.
    """
    step_names = [s for _, s, _ in dims.funnel_steps(steps)]
    stacked = snapshot_parts(for_app(events, app), step_names[-1], step_names, [], recent_n, app_source=events)
    return fold_parts(stacked, step_names, [], recent_field, with_apps=True)


def _both_scopes(df: DataFrame, extra: list[str], *aggs) -> DataFrame:
    """``aggs`` per ``(app_slug, *extra)`` and per ``extra`` over all apps, in one aggregate.

    Grouping sets evaluate both scopes from one scan; ``is_all`` marks the
    all-apps rows, and the per-app group of rows without an app is dropped.
    """
    grouped = df.groupingSets([["app_slug", *extra], extra], "app_slug", *extra).agg(
        *aggs, (F.grouping("app_slug") == 1).alias("is_all")
    )
    return grouped.where(F.col("is_all") | F.col("app_slug").isNotNull())


def snapshots_by_app(events: DataFrame, steps: DataFrame, recent_n: int = RECENT_N) -> DataFrame:
    """The all-apps snapshot (``app_slug`` null) and one snapshot per app, as one table.

    Every part is computed for both scopes by one grouping-sets aggregate, so
    the store is scanned once per part rather than once per part and scope.
    """
    step_names = [s for _, s, _ in dims.funnel_steps(steps)]
    last_step = step_names[-1]
    kpi = _both_scopes(
        events,
        [],
        F.count(F.lit(1)).alias("total"),
        F.count_distinct("session_id").alias("sessions"),
        F.count_distinct("anonymous_id").alias("users"),
        F.count_distinct(F.when(F.col("event_type") == last_step, F.col("session_id"))).alias("purchase_sessions"),
    )
    types = _both_scopes(events, ["event_type"], F.count(F.lit(1)).alias("count"))
    screens = _both_scopes(
        screen_exits(events),
        ["screen_name"],
        ms_to_seconds_1dp(F.avg("duration_ms")).alias("avg_sec"),
        F.count(F.lit(1)).alias("views"),
    )
    funnel = _both_scopes(
        events.where(F.col("event_type").isin(step_names)).withColumnRenamed("event_type", "step"),
        ["step"],
        F.count_distinct("session_id").alias("step_sessions"),
    )
    latest = events.select("app_slug", "id", "event_id")
    recent = by_app.latest_per_group(by_app.with_app(latest), ["app_slug"], recent_n).withColumn(
        "is_all", F.lit(False)
    ).unionByName(
        latest.orderBy(F.desc("id")).limit(recent_n).withColumn("app_slug", F.lit(None).cast("string"))
        .withColumn("is_all", F.lit(True))
    )
    # Grouping sets give no grand total for an empty store; this row keeps the all-apps snapshot there.
    stacked = rows_df(events.sparkSession, [(True, None, "scope")], ALL_APPS_SCHEMA)
    for name, part in [("kpi", kpi), ("type", types), ("screen", screens), ("funnel", funnel), ("recent", recent)]:
        stacked = stacked.unionByName(part.withColumn("part", F.lit(name)), allowMissingColumns=True)
    rows = fold_parts(stacked, step_names, ["is_all", "app_slug"], "id").drop("is_all")
    return _with_apps(rows, events)


SNAPSHOT_COLUMNS = [f.name for f in schema.SNAPSHOT_SCHEMA]


# Equivalent SQL of the all-apps snapshot over the same tables, used by the tests.
STATS_SNAPSHOT_SQL = """
WITH types AS (SELECT event_type, count(*)::BIGINT AS n FROM event_log GROUP BY event_type),
screens AS (
  SELECT screen_name, sign(avg(duration_ms)) * floor(abs(avg(duration_ms)) / 100 + 0.5) / 10 AS avg_sec,
         count(*)::BIGINT AS views
  FROM event_log WHERE event_type = 'screen_exited' AND screen_name IS NOT NULL AND duration_ms IS NOT NULL
  GROUP BY screen_name),
funnel AS (
  SELECT s.step_no, s.step, count(DISTINCT e.session_id)::BIGINT AS sessions
  FROM funnel_steps s LEFT JOIN event_log e ON e.event_type = s.step GROUP BY s.step_no, s.step),
kpi AS (SELECT count(*)::BIGINT AS total, count(DISTINCT session_id)::BIGINT AS sessions,
               count(DISTINCT anonymous_id)::BIGINT AS users FROM event_log),
last_step AS (SELECT sessions FROM funnel ORDER BY step_no DESC LIMIT 1),
recent AS (SELECT id FROM event_log ORDER BY id DESC LIMIT 100)
SELECT kpi.total, kpi.sessions, kpi.users,
  coalesce((SELECT list(event_type ORDER BY n DESC, event_type) FROM types), []) AS type_names,
  coalesce((SELECT list(n ORDER BY n DESC, event_type) FROM types), []) AS type_counts,
  coalesce((SELECT list(screen_name ORDER BY avg_sec DESC, screen_name) FROM screens), []) AS screen_names,
  coalesce((SELECT list(avg_sec ORDER BY avg_sec DESC, screen_name) FROM screens), []) AS screen_avg_sec,
  coalesce((SELECT list(views ORDER BY avg_sec DESC, screen_name) FROM screens), []) AS screen_views,
  (SELECT list(step ORDER BY step_no) FROM funnel) AS funnel_names,
  (SELECT list(sessions ORDER BY step_no) FROM funnel) AS funnel_sessions,
  (SELECT sessions FROM last_step) AS purchase_sessions,
  CASE WHEN kpi.sessions > 0 THEN (SELECT sessions FROM last_step)::DOUBLE / kpi.sessions * 100 ELSE 0.0 END
    AS conversion_rate,
  coalesce((SELECT list(id ORDER BY id DESC) FROM recent), []) AS recent_ids,
  coalesce((SELECT list(DISTINCT app_slug ORDER BY app_slug) FROM event_log WHERE app_slug IS NOT NULL), [])
    AS apps
FROM kpi"""


def snapshot_document(
    events: DataFrame, steps: DataFrame, app: str | None = None, recent_n: int = RECENT_N
) -> DataFrame:
    """The statistics snapshot as one JSON document per request, in the dashboard's shape.

    One row, column ``document``: ``total, sessions, users, byType[{event_type,
    count}], screenTime[{screen_name, avg_sec, views}], funnel[{step,
    sessions}], purchaseSessions, conversionRate, recent[full rows, newest
    first], apps``. Timestamps in ``recent`` are ISO-8601 UTC text.
    """
    snap = stats_snapshot(events, steps, app, recent_n)
    fields = [
        iso_utc(F.col(c)).alias(c) if c in ("timestamp", "received_at") else F.col(c)
        for c in schema.EVENT_COLUMNS
    ]
    recent = recent_events(events, app, recent_n).select(F.struct(*fields).alias("row"), "id")
    recent_rows = recent.agg(
        F.transform(F.sort_array(F.collect_list(F.struct((-F.col("id")).alias("k"), F.col("row").alias("v")))),
                    lambda x: x["v"]).alias("recent")
    )
    by_type = F.arrays_zip(F.col("type_names").alias("event_type"), F.col("type_counts").alias("count"))
    screen_time = F.arrays_zip(
        F.col("screen_names").alias("screen_name"), F.col("screen_avg_sec").alias("avg_sec"),
        F.col("screen_views").alias("views"),
    )
    funnel = F.arrays_zip(F.col("funnel_names").alias("step"), F.col("funnel_sessions").alias("sessions"))
    # The snapshot and the recent rows are one-row aggregates; the join pairs one row with one row.
    document = snap.crossJoin(recent_rows).select(
        F.to_json(
            F.struct(
                "total", "sessions", "users",
                by_type.alias("byType"),
                screen_time.alias("screenTime"),
                funnel.alias("funnel"),
                F.col("purchase_sessions").alias("purchaseSessions"),
                F.col("conversion_rate").alias("conversionRate"),
                F.coalesce("recent", F.array()).alias("recent"),
                "apps",
            ),
            {"ignoreNullFields": "false"},
        ).alias("document")
    )
    return document


# Equivalent SQL of the snapshot table (all apps, then every app), used by the tests.
SNAPSHOTS_BY_APP_SQL = """
WITH scopes AS (
  SELECT NULL::VARCHAR AS scope UNION ALL SELECT DISTINCT app_slug FROM event_log WHERE app_slug IS NOT NULL
), ev AS (
  SELECT s.scope, e.* FROM scopes s JOIN event_log e ON s.scope IS NULL OR e.app_slug = s.scope
), kpi AS (
  SELECT scope, count(*)::BIGINT AS total, count(DISTINCT session_id)::BIGINT AS sessions,
         count(DISTINCT anonymous_id)::BIGINT AS users
  FROM ev GROUP BY scope
), types AS (
  SELECT scope, event_type, count(*)::BIGINT AS n FROM ev GROUP BY scope, event_type
), screens AS (
  SELECT scope, screen_name, sign(avg(duration_ms)) * floor(abs(avg(duration_ms)) / 100 + 0.5) / 10 AS avg_sec,
         count(*)::BIGINT AS views
  FROM ev WHERE event_type = 'screen_exited' AND screen_name IS NOT NULL AND duration_ms IS NOT NULL
  GROUP BY scope, screen_name
), funnel AS (
  SELECT s.scope, f.step_no, f.step,
         (SELECT count(DISTINCT e.session_id) FROM ev e
          WHERE e.scope IS NOT DISTINCT FROM s.scope AND e.event_type = f.step)::BIGINT AS sessions
  FROM scopes s, funnel_steps f
), recent AS (
  SELECT scope, id FROM ev QUALIFY row_number() OVER (PARTITION BY scope ORDER BY id DESC) <= 100
), last_step AS (
  SELECT scope, sessions FROM funnel QUALIFY row_number() OVER (PARTITION BY scope ORDER BY step_no DESC) = 1
)
SELECT s.scope AS app_slug, k.total, k.sessions, k.users,
  coalesce((SELECT list(event_type ORDER BY n DESC, event_type) FROM types t WHERE t.scope IS NOT DISTINCT FROM s.scope), [])
    AS type_names,
  coalesce((SELECT list(n ORDER BY n DESC, event_type) FROM types t WHERE t.scope IS NOT DISTINCT FROM s.scope), [])
    AS type_counts,
  coalesce((SELECT list(screen_name ORDER BY avg_sec DESC, screen_name) FROM screens c
            WHERE c.scope IS NOT DISTINCT FROM s.scope), []) AS screen_names,
  coalesce((SELECT list(avg_sec ORDER BY avg_sec DESC, screen_name) FROM screens c
            WHERE c.scope IS NOT DISTINCT FROM s.scope), []) AS screen_avg_sec,
  coalesce((SELECT list(views ORDER BY avg_sec DESC, screen_name) FROM screens c
            WHERE c.scope IS NOT DISTINCT FROM s.scope), []) AS screen_views,
  (SELECT list(step ORDER BY step_no) FROM funnel f WHERE f.scope IS NOT DISTINCT FROM s.scope) AS funnel_names,
  (SELECT list(sessions ORDER BY step_no) FROM funnel f WHERE f.scope IS NOT DISTINCT FROM s.scope) AS funnel_sessions,
  l.sessions AS purchase_sessions,
  CASE WHEN k.sessions > 0 THEN l.sessions::DOUBLE / k.sessions * 100 ELSE 0.0 END AS conversion_rate,
  coalesce((SELECT list(id ORDER BY id DESC) FROM recent r WHERE r.scope IS NOT DISTINCT FROM s.scope), [])
    AS recent_ids,
  (SELECT coalesce(list(DISTINCT app_slug ORDER BY app_slug), []) FROM event_log WHERE app_slug IS NOT NULL) AS apps
FROM scopes s
JOIN kpi k ON k.scope IS NOT DISTINCT FROM s.scope
JOIN last_step l ON l.scope IS NOT DISTINCT FROM s.scope"""
