"""Small landing batches with results worked out by hand.

The payloads are made up for the tests: app, device and session names are
invented, and the last body is truncated on purpose.
"""

import datetime as dt

GOLDEN_PAYLOADS = [
    '{"app_slug":"cafe","device_id":"d1","session_id":"s1","user_id":"u1","platform":"ios","app_version":"1.0","os_version":"17","events":[{"name":"view_item_list","timestamp":1000},{"name":"","timestamp":1500},{"name":"view_item","timestamp":"2000","params":{"item_ID":7,"is_new":true,"note":null}},{"name":"screen_exited","timestamp":3000,"params":{"screen_name":"Menu","duration_ms":1200}},{"name":"purchase","timestamp":4000,"params":{"cart":{"qty":2}}}]}',
    '{"app_slug":"cafe","device_id":"d1","session_id":"s1","user_id":"u1","events":[{"name":"view_item_list","timestamp":1000},{"name":"purchase","timestamp":4000}]}',
    '{"app_slug":"cafe","device_id":"d2","session_id":"s2","user_id":"","events":[{"name":"view_item","timestamp":500.9},{"name":"screen_exited","timestamp":600,"params":{"screen_name":"Menu","duration_ms":0}},{"name":"screen_exited","timestamp":700,"params":{"screen_name":"Cart"}},{"name":"login_failed","timestamp":800},{"name":"sign_up","timestamp":""},{"name":"search","timestamp":null}]}',
    '{"app_slug":"pizza","device_id":"d1","session_id":"s1","events":[{"name":"view_item_list","timestamp":1000},{"name":"custom_ping","timestamp":5000}]}',
    '{"app_slug":"ghost","device_id":"d3","session_id":"s3","events":[]}',
    '{"app_slug":"cafe","device_id":4,"session_id":"s4","events":[{"name":"purchase","timestamp":1}]}',
    '{"app_slug":"cafe","device_id":"d5","session_id":"s5","events":[{"name":"purchase","timestamp":1},{"name":"search","timestamp":"2024-01-01T00:00:00Z"}]}',
    '{"app_slug":"cafe","device_id":"d6","session_id":"s6","events":[{"name":"purchase","timestamp":1},null]}',
    '{"app_slug":"cafe",',
]

RECEIVED = dt.datetime(2026, 3, 28, 18, 0, 0)

GOLDEN_STATUS = {1: "ok", 2: "ok", 3: "ok", 4: "ok", 5: "ok", 6: "invalid", 7: "aborted", 8: "aborted", 9: "malformed"}
GOLDEN_RECEIVED = {1: 4, 2: 2, 3: 5, 4: 2, 5: 0}

# Stored rows in arrival order: (event_id, app, epoch ms, screen, duration_ms, properties, user type).
GOLDEN_STORED = [
    ("d1-s1-1000-view_item_list-0", "cafe", 1000, None, None, None, "User"),
    ("d1-s1-2000-view_item-1", "cafe", 2000, None, None, {"is_new": True, "item_ID": 7, "note": None}, "User"),
    ("d1-s1-3000-screen_exited-2", "cafe", 3000, "Menu", 1200.0, None, "User"),
    ("d1-s1-4000-purchase-3", "cafe", 4000, None, None, {"cart": {"qty": 2}}, "User"),
    ("d1-s1-4000-purchase-1", "cafe", 4000, None, None, None, "User"),
    ("d2-s2-500.9-view_item-0", "cafe", 500, None, None, None, "Guest"),
    ("d2-s2-600-screen_exited-1", "cafe", 600, "Menu", 0.0, None, "Guest"),
    ("d2-s2-700-screen_exited-2", "cafe", 700, "Cart", None, None, "Guest"),
    ("d2-s2-800-login_failed-3", "cafe", 800, None, None, None, "Guest"),
    ("d2-s2--sign_up-4", "cafe", 0, None, None, None, "Guest"),
    ("d1-s1-5000-custom_ping-1", "pizza", 5000, None, None, None, "Guest"),
]


def golden_batches(spark, payloads=None, start_seq=1):
    from pulseboard import schema

    payloads = GOLDEN_PAYLOADS if payloads is None else payloads
    rows = [(start_seq + i, RECEIVED + dt.timedelta(seconds=i), p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, schema.BATCH_SCHEMA)
