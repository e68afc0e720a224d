"""Devices grouped into people, and the catalog of event properties, on made-up events."""

from pulseboard.operators import people, views


def test_chains_of_users_join_devices(spark):
    rows = [
        ("a2", "u1"), ("a1", "u1"), ("a1", "u2"), ("a3", "u2"),  # one person over two users
        ("u1", None), ("b", ""),  # nobody signed in; a device id may look like a user id
        ("B", "x"), ("B", "x"), (None, "x"),
    ]
    found = people.stitch_people(spark.createDataFrame(rows, "anonymous_id string, user_id string"))
    assert sorted(map(tuple, found.collect())) == [
        ("B", "B", 1), ("a1", "a1", 2), ("a2", "a1", 2), ("a3", "a1", 2), ("b", "b", 0), ("u1", "u1", 0)
    ]


def test_nobody_signed_in(spark):
    found = people.stitch_people(spark.createDataFrame([("a", None)], "anonymous_id string, user_id string"))
    assert list(map(tuple, found.collect())) == [("a", "a", 0)]


def test_property_catalog(spark):
    rows = [
        (1, "view", '{"a":1,"b":null}'), (2, "view", ' {"b" : "1", "a":2.5e3}'), (3, "view", '{"a":[1],"":{"x":true}}'),
        (4, "view", '{"a":true} x'), (5, "view", '{"a":{"c":1,"c":2}}'), (6, "view", "[1]"), (7, "view", None), (8, "buy", '{"A":false}'),
    ]
    events = spark.createDataFrame(rows, "received_at int, event_type string, properties string")
    assert sorted(map(tuple, views.property_catalog(events).collect())) == [
        ("buy", "A", "boolean", 1, 8, 8, 1), ("view", "", "object", 1, 3, 3, 7), ("view", "a", "array", 1, 3, 3, 7),
        ("view", "a", "number", 2, 1, 2, 7), ("view", "b", "null", 1, 1, 1, 7), ("view", "b", "string", 1, 2, 2, 7),
    ]
