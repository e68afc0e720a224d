"""Derived dashboard views: categories, errors, funnel shares and feed rows.

Category and error views start from per-type counts, so the event table is
aggregated once and only the small per-type result meets the taxonomy.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import defaults
from ..functions import json as J
from ..functions.text import iso_utc, labelize, ms_to_seconds_1dp
from . import dims
from .metrics import for_app, funnel, recent_events


def _taxonomy(taxonomy: DataFrame) -> DataFrame:
    return dims.sized_broadcast(
        taxonomy.select("event_type", "category", "category_no"), dims.MAX_TAXONOMY_ROWS, "event_taxonomy"
    )


def with_category(df: DataFrame, taxonomy: DataFrame) -> DataFrame:
    tax = _taxonomy(taxonomy).withColumnRenamed("event_type", "tax_type__")
    return (
        df.join(tax, df.event_type == tax.tax_type__, "left")
        .drop("tax_type__")
        .withColumn("category", F.coalesce("category", F.lit(defaults.OTHER_CATEGORY)))
        .withColumn("category_no", F.coalesce("category_no", F.lit(defaults.OTHER_CATEGORY_NO)).cast("int"))
    )


def categorize(events: DataFrame, taxonomy: DataFrame, errors: DataFrame) -> DataFrame:
    """Category of every event (``Other``/8 when unlisted) and its error flag."""
    keys = dims.sized_broadcast(dims.error_type_keys(errors), dims.MAX_ERROR_TYPES, "error_types")
    categorized = with_category(events.select("id", "event_type"), taxonomy)
    flagged = categorized.join(keys, categorized.event_type == keys.error_type__, "left")
    return flagged.select(
        "id",
        "event_type",
        "category",
        "category_no",
        F.col("error_type__").isNotNull().alias("is_error"),
    )


def _type_counts(events: DataFrame, keys: list[str]) -> DataFrame:
    return events.groupBy(*keys, "event_type").agg(F.count(F.lit(1)).alias("count"))


def non_error_type_counts(events: DataFrame, errors: DataFrame, keys: list[str]) -> DataFrame:
    return _type_counts(dims.keep_error_types(events, errors, keep=False), keys)


def category_totals_of(type_counts: DataFrame, taxonomy: DataFrame, keys: list[str]) -> DataFrame:
    """Per category: number of types seen and event total, from per-type counts."""
    return (
        with_category(type_counts, taxonomy)
        .groupBy(*keys, "category_no", "category")
        .agg(F.count(F.lit(1)).alias("n_types"), F.sum("count").cast("bigint").alias("total"))
    )


def category_totals(events: DataFrame, taxonomy: DataFrame, errors: DataFrame, app: str | None = None) -> DataFrame:
    """Per category, distinct types and total events; error types left out."""
    counts = non_error_type_counts(for_app(events, app), errors, [])
    return category_totals_of(counts, taxonomy, []).orderBy("category_no")


def category_breakdown_of(type_counts: DataFrame, taxonomy: DataFrame, keys: list[str]) -> DataFrame:
    ranked = Window.partitionBy(*keys, "category_no").orderBy(F.desc("count"), F.asc("event_type"))
    return with_category(type_counts, taxonomy).select(
        *keys,
        "category_no",
        "category",
        F.row_number().over(ranked).alias("position"),
        "event_type",
        "count",
    )


def category_breakdown(events: DataFrame, taxonomy: DataFrame, errors: DataFrame, app: str | None = None) -> DataFrame:
    """Every non-error type ranked by count within its category."""
    counts = non_error_type_counts(for_app(events, app), errors, [])
    return category_breakdown_of(counts, taxonomy, []).orderBy("category_no", "position")


def error_counts(events: DataFrame, errors: DataFrame, app: str | None = None) -> DataFrame:
    """Counts of the error types that occur; count descending, then name."""
    return (
        _type_counts(dims.keep_error_types(for_app(events, app), errors), [])
        .orderBy(F.desc("count"), F.asc("event_type"))
    )


def with_funnel_percentages(funnel_rows: DataFrame, steps: DataFrame, keys: list[str], step_list=None) -> DataFrame:
    """Adds label and the shares of the first and of the largest step.

    ``max`` is the largest step count but at least 1; ``top`` is the count of the
    first step, or ``max`` when that is 0. Both shares round half up to integers.
    """
    step_list = step_list or dims.funnel_steps(steps)
    labels = funnel_rows.sparkSession.range(1).select(F.inline(dims.steps_literal(step_list)))
    labels = labels.select("step_no", "label")
    scope = Window.partitionBy(*keys)
    first_step = F.min_by("sessions", "step_no").over(scope)
    largest = F.greatest(F.max("sessions").over(scope), F.lit(1))
    with_stats = funnel_rows.join(labels, "step_no").select(
        *keys, "step_no", "step", "label", "sessions",
        largest.alias("max__"),
        F.when(first_step == 0, largest).otherwise(first_step).alias("top__"),
    )
    return with_stats.select(
        *keys,
        "step_no",
        "step",
        "label",
        "sessions",
        F.floor(F.col("sessions").cast("double") / F.col("top__") * 100 + 0.5).cast("int").alias("pct_of_top"),
        F.floor(F.col("sessions").cast("double") / F.col("max__") * 100 + 0.5).cast("int").alias("pct_of_max"),
    )


def funnel_percentages(events: DataFrame, steps: DataFrame, app: str | None = None) -> DataFrame:
    """Funnel steps with labels and integer shares of the first and of the largest step."""
    step_list = dims.funnel_steps(steps)
    rows = funnel(events, steps, app, step_list)
    return with_funnel_percentages(rows, steps, [], step_list).orderBy("step_no")


def _user_columns():
    signed_in = F.col("user_id").isNotNull() & (F.col("user_id") != "")
    return (
        F.when(signed_in, "User").otherwise("Guest").alias("user_type"),
        F.when(signed_in, F.col("user_id")).otherwise(F.col("anonymous_id")).alias("identity"),
    )


def event_feed(events: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Feed classification of every event: type class and label, seconds, actor."""
    t = F.col("event_type")
    type_class = (
        F.when(t == "screen_entered", "enter")
        .when(t == "screen_exited", "exit")
        .when(t.contains("login") | t.contains("signup"), "login")
        .otherwise("event")
    )
    type_label = F.when(t == "screen_entered", "enter").when(t == "screen_exited", "exit").otherwise(t)
    user_type, identity = _user_columns()
    return events.select(
        *keep,
        "event_id",
        "timestamp",
        "app_slug",
        type_class.alias("type_class"),
        type_label.alias("type_label"),
        "screen_name",
        ms_to_seconds_1dp(F.col("duration_ms")).alias("duration_sec"),
        user_type,
        identity,
        "properties",
    )


def recent_feed(events: DataFrame, app: str | None = None, n: int = 100) -> DataFrame:
    """Feed rows of the ``n`` latest arrivals with their id, newest first."""
    return event_feed(recent_events(events, app, n), keep=("id",))


# Fields of the event detail view, in display order: (number, label).
DETAIL_FIELDS = [
    (1, "Time"),
    (2, "App"),
    (3, "Type"),
    (4, "Screen"),
    (5, "Duration"),
    (6, "User Type"),
    (7, "User ID"),
    (8, "Anonymous ID"),
    (9, "Session ID"),
    (10, "Platform"),
    (11, "App Version"),
    (12, "OS Version"),
]


# Most distinct names that are labelled once and broadcast back to the rows.
MAX_DISTINCT_LABELS = 200_000


def with_labels(df: DataFrame, column: str, label: str) -> DataFrame:
    """Adds ``label = labelize(column)``, computed once per distinct value.

    Event types and property keys take few distinct values, so the labels of
    the distinct values are broadcast (after a size check) and joined back
    instead of running the text rule on every row; past the bound every row
    is labelled where it is.
    """
    names = df.select(F.col(column).alias("name__")).distinct()
    if not dims.fits(names, MAX_DISTINCT_LABELS):
        return df.withColumn(label, labelize(F.col(column)))
    labels = F.broadcast(names.select("name__", labelize(F.col("name__")).alias(label)))
    return df.join(labels, F.col(column).eqNullSafe(F.col("name__")), "left").drop("name__")


def event_details(events: DataFrame) -> DataFrame:
    """Each event unpivoted into its labelled detail fields; null and empty values dropped."""
    seconds = ms_to_seconds_1dp(F.col("duration_ms"))
    user_type, _ = _user_columns()
    values = [
        iso_utc(F.col("timestamp")),
        F.col("app_slug"),
        F.col("event_type"),
        F.col("screen_name"),
        F.when(seconds.isNotNull(), F.format_string("%.1fs", seconds)),
        user_type,
        F.col("user_id"),
        F.col("anonymous_id"),
        F.col("session_id"),
        F.col("platform"),
        F.col("app_version"),
        F.col("os_version"),
    ]
    fields = F.array(
        *[
            F.struct(F.lit(no).alias("field_no"), F.lit(label).alias("field"), value.cast("string").alias("value"))
            for (no, label), value in zip(DETAIL_FIELDS, values)
        ]
    )
    kept = F.filter(fields, lambda f: f["value"].isNotNull() & (f["value"] != ""))
    titled = with_labels(events, "event_type", "title")
    return titled.select("event_id", "title", F.inline(kept))


def event_properties(events: DataFrame) -> DataFrame:
    """One row per top-level property with a readable label and display value.

    Properties that are absent, unparsable, or not a JSON object give no rows.
    """
    props = F.try_variant_get(J.parse_single_json(F.col("properties")), "$", "map<string,variant>")
    entries = (
        events.where(F.col("properties").isNotNull())
        .select("event_id", F.explode_outer(props).alias("key", "v"))
        .where(F.col("key").isNotNull())
    )
    v = F.col("v")
    k = J.kind(v)
    text = F.try_variant_get(v, "$", "string")
    value = (
        F.when(k == "null", F.lit(None).cast("string"))
        .when(k == "string", F.when(text != "", text))
        .when(k == "boolean", F.when(F.try_variant_get(v, "$", "boolean"), "Yes").otherwise("No"))
        .when(k == "number", J.number_text(v))
        .otherwise(F.to_json(v))
    )
    return entries.select("event_id", "key", labelize(F.col("key")).alias("label"), value.alias("value"))


def property_catalog(events: DataFrame) -> DataFrame:
    """Which top-level properties each event type carries, with which JSON types, how often and since when.

    Only properties that are exactly one JSON object without repeated keys
    count; ``type_events`` is the number of all events of the type.
    """
    props = F.try_variant_get(J.parse_single_json(F.col("properties")), "$", "map<string,variant>")
    entries = (
        events.where(F.col("properties").isNotNull())
        .select("event_type", "received_at", F.explode_outer(props).alias("property", "v"))
        .where(F.col("property").isNotNull())
    )
    value_type = F.coalesce(J.kind(F.col("v")), F.lit("null"))
    found = entries.groupBy("event_type", "property", value_type.alias("value_type")).agg(
        F.count("*").alias("events"), F.min("received_at").alias("first_received_at"), F.max("received_at").alias("last_received_at")
    )
    return found.join(events.groupBy("event_type").agg(F.count("*").alias("type_events")), "event_type")


# Equivalent SQL over the same tables for each view, used by the tests.
_CATEGORIZED_SQL = """
SELECT e.*, coalesce(t.category, 'Other') AS category, coalesce(t.category_no, 8)::INTEGER AS category_no
FROM event_log e LEFT JOIN event_taxonomy t ON t.event_type = e.event_type"""
CATEGORIZE_SQL = f"""
SELECT id, event_type, category, category_no,
       coalesce(event_type IN (SELECT event_type FROM error_types), false) AS is_error
FROM ({_CATEGORIZED_SQL})"""
CATEGORY_TOTALS_SQL = f"""
SELECT category_no, category, count(DISTINCT event_type)::BIGINT AS n_types, count(*)::BIGINT AS total
FROM ({_CATEGORIZED_SQL})
WHERE event_type NOT IN (SELECT event_type FROM error_types)
GROUP BY category_no, category"""
CATEGORY_BREAKDOWN_SQL = f"""
SELECT category_no, category,
       row_number() OVER (PARTITION BY category_no ORDER BY count DESC, event_type)::INTEGER AS position,
       event_type, count
FROM (SELECT category_no, category, event_type, count(*)::BIGINT AS count
      FROM ({_CATEGORIZED_SQL})
      WHERE event_type NOT IN (SELECT event_type FROM error_types)
      GROUP BY category_no, category, event_type)"""
ERROR_COUNTS_SQL = """
SELECT event_type, count(*)::BIGINT AS count FROM event_log
WHERE event_type IN (SELECT event_type FROM error_types) GROUP BY event_type"""
FUNNEL_PERCENTAGES_SQL = """
WITH f AS (
  SELECT s.step_no::INTEGER AS step_no, s.step, s.label, count(DISTINCT e.session_id)::BIGINT AS sessions
  FROM funnel_steps s LEFT JOIN event_log e ON e.event_type = s.step
  GROUP BY s.step_no, s.step, s.label
), m AS (
  SELECT greatest(max(sessions), 1) AS mx, arg_min(sessions, step_no) AS first_step FROM f
)
SELECT step_no, step, label, sessions,
       floor(sessions::DOUBLE / CASE WHEN first_step = 0 THEN mx ELSE first_step END * 100 + 0.5)::INTEGER AS pct_of_top,
       floor(sessions::DOUBLE / mx * 100 + 0.5)::INTEGER AS pct_of_max
FROM f, m"""
_FEED_COLUMNS_SQL = """
event_id, timestamp, app_slug,
CASE WHEN event_type = 'screen_entered' THEN 'enter' WHEN event_type = 'screen_exited' THEN 'exit'
     WHEN contains(event_type, 'login') OR contains(event_type, 'signup') THEN 'login' ELSE 'event' END AS type_class,
CASE WHEN event_type = 'screen_entered' THEN 'enter' WHEN event_type = 'screen_exited' THEN 'exit'
     ELSE event_type END AS type_label,
screen_name,
sign(duration_ms) * floor(abs(duration_ms) / 100 + 0.5) / 10 AS duration_sec,
CASE WHEN user_id IS NOT NULL AND user_id <> '' THEN 'User' ELSE 'Guest' END AS user_type,
CASE WHEN user_id IS NOT NULL AND user_id <> '' THEN user_id ELSE anonymous_id END AS identity,
properties"""
EVENT_FEED_SQL = f"SELECT {_FEED_COLUMNS_SQL} FROM event_log"
RECENT_FEED_SQL = f"SELECT id, {_FEED_COLUMNS_SQL} FROM (SELECT * FROM event_log ORDER BY id DESC LIMIT 100)"


# Equivalent SQL of the detail view, used by the tests. The label rule is
# applied character by character: a lower-case ASCII letter is upper-cased when
# it starts the text or follows a character that is not an ASCII letter or digit.
_LABEL_SQL = """
array_to_string(list_transform(range(1, length(replace(event_type, '_', ' ')) + 1), lambda i:
  CASE WHEN substr(replace(event_type, '_', ' '), i, 1) BETWEEN 'a' AND 'z'
        AND (i = 1 OR NOT regexp_matches(substr(replace(event_type, '_', ' '), i - 1, 1), '^[A-Za-z0-9]$'))
       THEN upper(substr(replace(event_type, '_', ' '), i, 1))
       ELSE substr(replace(event_type, '_', ' '), i, 1) END), '')"""
EVENT_DETAILS_SQL = f"""
WITH d AS (
  SELECT event_id, {_LABEL_SQL} AS title,
         sign(duration_ms) * floor(abs(duration_ms) / 100 + 0.5) / 10 AS secs, *
  FROM event_log
), f AS (
  SELECT event_id, title, unnest([
    {{'field_no': 1, 'field': 'Time', 'value': strftime(timezone('UTC', "timestamp"), '%Y-%m-%dT%H:%M:%S.%gZ')}},
    {{'field_no': 2, 'field': 'App', 'value': app_slug}},
    {{'field_no': 3, 'field': 'Type', 'value': event_type}},
    {{'field_no': 4, 'field': 'Screen', 'value': screen_name}},
    {{'field_no': 5, 'field': 'Duration', 'value': CASE WHEN secs IS NOT NULL THEN printf('%.1fs', secs) END}},
    {{'field_no': 6, 'field': 'User Type', 'value': CASE WHEN user_id IS NOT NULL AND user_id <> '' THEN 'User' ELSE 'Guest' END}},
    {{'field_no': 7, 'field': 'User ID', 'value': user_id}},
    {{'field_no': 8, 'field': 'Anonymous ID', 'value': anonymous_id}},
    {{'field_no': 9, 'field': 'Session ID', 'value': session_id}},
    {{'field_no': 10, 'field': 'Platform', 'value': platform}},
    {{'field_no': 11, 'field': 'App Version', 'value': app_version}},
    {{'field_no': 12, 'field': 'OS Version', 'value': os_version}}
  ]) AS x FROM d
)
SELECT event_id, title, x.field_no::INTEGER AS field_no, x.field AS field, x.value AS value
FROM f WHERE x.value IS NOT NULL AND x.value <> ''"""
