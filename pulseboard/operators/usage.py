"""Active use: exact numbers of distinct devices and sessions over sliding periods.

A device that is active on a day counts for every period that ends on that day or
within the days after it. Instead of comparing each day with all events of its
period, every active day opens a stretch of days on which the device counts, and
the stretch ends early where its next active day opens a new one. What is left to
do is to add up openings and endings in order of days.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .sessions import DAY_MICROS

PERIODS = (1, 7, 30)


def rolling_usage(events: DataFrame, periods: tuple[int, ...] = PERIODS) -> DataFrame:
    """Per app and day, devices and sessions active in the periods of so many days that end with it.

    Days are UTC days of receipt, as device clocks can be wrong. Rows whose
    ``app_slug`` is null cover all events, also those without an app. An app has
    a row for each day with a device in the longest period, up to the last day
    of all events.
    """
    day = F.floor(F.unix_micros("received_at") / DAY_MICROS).cast("int")
    kinds = F.array(
        F.struct(F.lit("devices").alias("kind"), F.col("anonymous_id").alias("key")), F.struct(F.lit("sessions").alias("kind"), F.col("session_id").alias("key"))
    )
    active = events.select("app_slug", day.alias("day"), F.inline(kinds)).where("key IS NOT NULL").distinct()
    everything = active.select(F.lit(True).alias("is_all"), F.lit(None).cast("string").alias("app_slug"), "day", "kind", "key").distinct()
    active = everything.unionByName(active.where("app_slug IS NOT NULL").withColumn("is_all", F.lit(False)))

    scope = ["is_all", "app_slug"]
    following = F.lead("day").over(Window.partitionBy(*scope, "kind", "key").orderBy("day"))
    active = active.withColumn("following", following)
    opened = F.struct("day", *[F.lit(1).alias(f"p{p}") for p in periods])
    closed = [
        F.struct(F.least(F.col("day") + p, "following").alias("day"), *[F.lit(-1 if p == q else 0).alias(f"p{q}") for q in periods]) for p in periods
    ]
    changes = active.select(*scope, "kind", F.inline(F.array(opened, *closed))).groupBy(*scope, "day").agg(
        *[F.sum(F.when(F.col("kind") == kind, F.col(f"p{p}")).otherwise(0)).alias(f"{kind}_{p}d") for kind in ("devices", "sessions") for p in periods]
    )

    columns = [f"{kind}_{p}d" for kind in ("devices", "sessions") for p in periods]
    in_order = Window.partitionBy(*scope).orderBy("day")
    counts = changes.select(*scope, "day", F.lead("day").over(in_order).alias("until"), *[F.sum(c).over(in_order).alias(c) for c in columns])
    # A count holds until the next change, which may be after the last day of all events.
    end = events.agg(F.max(day).alias("last_day"))
    counts = counts.where(f"devices_{max(periods)}d > 0").crossJoin(F.broadcast(end)).where("day <= last_day")
    days = F.sequence(F.col("day"), F.least(F.col("until") - 1, "last_day"))
    return counts.withColumn("day", F.explode(days)).select(
        "app_slug", F.date_from_unix_date("day").alias("day"), *columns
    )


# Equivalent SQL over the same table, used by the tests.
ROLLING_USAGE_SQL = """
WITH seen AS (
  SELECT DISTINCT app_slug, anonymous_id, session_id, CAST(received_at AS DATE) AS day FROM event_log),
scoped AS (
  SELECT false AS is_all, * FROM seen WHERE app_slug IS NOT NULL
  UNION ALL SELECT true, NULL, anonymous_id, session_id, day FROM seen),
days AS (
  SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM seen)
SELECT app_slug, days.day,
  count(DISTINCT anonymous_id) FILTER (scoped.day = days.day) AS devices_1d,
  count(DISTINCT anonymous_id) FILTER (scoped.day > days.day - 7) AS devices_7d,
  count(DISTINCT anonymous_id) AS devices_30d,
  count(DISTINCT session_id) FILTER (scoped.day = days.day) AS sessions_1d,
  count(DISTINCT session_id) FILTER (scoped.day > days.day - 7) AS sessions_7d,
  count(DISTINCT session_id) AS sessions_30d
FROM days JOIN scoped ON scoped.day BETWEEN days.day - 29 AND days.day
GROUP BY is_all, app_slug, days.day"""
