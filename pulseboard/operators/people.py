"""Groups devices into people by the users who signed in on them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..workspace import staged
from .components import connected_components

#: Device and user ids can be equal, so nodes carry a mark; devices sort first and so name a group.
DEVICE, USER = "d", "u"


def stitch_people(events: DataFrame) -> DataFrame:
    """Per device: ``anonymous_id, person_id, users``.

    Devices that a chain of signed-in users links are one person, named by the
    smallest of their ids; ``users`` counts the person's distinct users. A
    device on which nobody signed in is a person of its own. Rows without a
    device are ignored.
    """
    links = events.where("user_id <> ''").select(
        F.concat(F.lit(DEVICE), "anonymous_id").alias("a"), F.concat(F.lit(USER), "user_id").alias("b")
    )
    groups = staged(connected_components(links.where("a IS NOT NULL")), "people")
    users = groups.where(F.col("node").startswith(USER)).groupBy("component").agg(F.count("*").alias("users"))
    linked = groups.where(F.col("node").startswith(DEVICE)).join(users, "component").select(
        F.expr("substring(node, 2)").alias("anonymous_id"), F.expr("substring(component, 2)").alias("person_id"), "users"
    )
    devices = events.where("anonymous_id IS NOT NULL").select("anonymous_id").distinct()
    return devices.join(linked, "anonymous_id", "left").select(
        "anonymous_id", F.coalesce("person_id", "anonymous_id").alias("person_id"), F.coalesce("users", F.lit(0)).cast("long").alias("users")
    )
