"""Reading positions: a viewer who reconnects gets what was delivered meanwhile, each event once.

Live delivery keeps the rows of every micro-batch as a numbered version. A
viewer's position is the number up to which versions were looked at, and the
few below it that were still being written then. A visit reads only the
versions that its viewers have not had, so its cost follows from how long they
were away, not from the length of the history.

    visit = inbox.unread(spark, "/shared/out", "/shared/positions", viewers_df)
    versions.append(visit.rows, "/shared/inbox", visit.name)   # or send them
    inbox.mark_read(visit)

A visit keeps its name until it is marked as read. So one that stopped midway
and is made again replaces its own rows in a table written like this. Visits that
share these folders come one after the other; groups of viewers can have folders
of their own.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import dims
from ..sources import versions
from ..sources.literal import empty_df
from .delivery import DELIVERY_SCHEMA

POSITION_SCHEMA = T.StructType(
    [
        T.StructField("subscriber_id", T.StringType()), T.StructField("upto", T.LongType()),
        T.StructField("unfinished", T.ArrayType(T.LongType())),
    ]
)


@dataclass
class Visit:
    """Unread deliveries of some viewers, and every viewer's position once they are read."""

    name: str
    rows: DataFrame
    positions: DataFrame
    positions_path: str


def _is_new(number: Column) -> Column:
    """Whether the viewer of this row has not had that version."""
    return (number > F.col("upto")) | F.array_contains("unfinished", number)


def unread(spark: SparkSession, out_path: str, positions_path: str, viewers: DataFrame) -> Visit:
    """What live delivery wrote to ``out_path`` for the given ``viewers(subscriber_id)`` since they last read.

    A viewer without a position has read nothing yet. Repeated viewers count
    once, and a null is none. Those who are not among ``viewers`` keep their
    positions.
    """
    before = versions.latest_version(spark, positions_path)
    positions = versions.read_latest(spark, positions_path, POSITION_SCHEMA)
    here = viewers.select("subscriber_id").where("subscriber_id IS NOT NULL").distinct().join(positions, "subscriber_id", "left")
    nothing = F.array().cast("array<bigint>")
    here = here.select("subscriber_id", F.coalesce("upto", F.lit(-1)).alias("upto"), F.coalesce("unfinished", nothing).alias("unfinished"))

    oldest = here.agg(F.min("upto").alias("upto"), F.array_distinct(F.flatten(F.collect_set("unfinished"))).alias("unfinished")).first()
    written = versions.numbered(spark, out_path)
    wanted = {} if oldest.upto is None else {n: path for n, path in written.items() if n > oldest.upto or n in oldest.unfinished}
    finished = {n: path for n, path in wanted.items() if versions.is_finished(spark, path)}

    rows = empty_df(spark, DELIVERY_SCHEMA)
    if finished:
        number = F.regexp_extract(F.substring_index("_metadata.file_path", "/", -2), "[0-9]+", 0).cast("long")
        sent = spark.read.schema(DELIVERY_SCHEMA).parquet(*finished.values()).withColumn("version", number)
        readers = dims.sized_broadcast(here, dims.MAX_SUBSCRIPTIONS, "viewers")
        rows = sent.join(readers, "subscriber_id").where(_is_new(F.col("version"))).select(*DELIVERY_SCHEMA.names)

    still_open = F.array(*(F.lit(n) for n in sorted(wanted.keys() - finished.keys()))).cast("array<bigint>")
    newest = F.greatest("upto", F.lit(max(written, default=-1))).cast("bigint")
    moved = here.withColumn("unfinished", F.filter(still_open, _is_new)).withColumn("upto", newest)
    after = positions.join(here, "subscriber_id", "left_anti").unionByName(moved)
    name = f"visit-{0 if before is None else versions.number_of(before) + 1}"
    return Visit(name, rows, after, positions_path)


def mark_read(visit: Visit) -> None:
    """Moves the visit's viewers past what it gave them."""
    versions.publish(visit.positions, visit.positions_path, visit.name)
