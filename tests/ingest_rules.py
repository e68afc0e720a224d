"""A plain-Python statement of the ingest rules, row by row, for checking the Spark job.

It is deliberately simple and slow: it reads small tables into memory.
"""

import datetime as dt
import json
import math
import re

MAX_BODY_BYTES = 2 * 1024 * 1024
PLAIN_DECIMAL = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\Z")
OPTIONAL = ("user_id", "platform", "app_version", "os_version")


class _Duplicate(ValueError):
    pass


def _no_duplicates(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Duplicate("repeated key")
    return dict(pairs)


def _no_constants(name):
    raise ValueError(name)


def parse(payload):
    try:
        return True, json.loads(payload, object_pairs_hook=_no_duplicates, parse_constant=_no_constants)
    except ValueError:
        return False, None


def is_number(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def structured(v):
    return isinstance(v, (bool, dict, list))


def number_text(v):
    if isinstance(v, int):
        return str(v)
    if v == math.floor(v) and abs(v) < 1e21:
        return str(int(v))
    return repr(v)


def text_value(v):
    if isinstance(v, str):
        return v
    if is_number(v):
        return number_text(v)
    return None


def usable(e):
    return (
        isinstance(e, dict)
        and isinstance(e.get("name"), str)
        and e["name"] != ""
        and (is_number(e.get("timestamp")) or isinstance(e.get("timestamp"), str))
    )


def ts_value(ts):
    if isinstance(ts, str):
        if ts == "":
            return 0.0
        if not PLAIN_DECIMAL.match(ts):
            return None
        return float(ts)
    return float(ts)


def params_of(e):
    p = e.get("params")
    return p if isinstance(p, dict) else {}


def status_of(payload):
    if len(payload.encode("utf-8")) > MAX_BODY_BYTES:
        return "too_large", None
    ok, doc = parse(payload)
    if not ok:
        return "malformed", None
    if not isinstance(doc, dict):
        return "invalid", None
    for f in ("app_slug", "device_id", "session_id"):
        if not isinstance(doc.get(f), str) or doc[f] == "":
            return "invalid", None
    events = doc.get("events")
    if not isinstance(events, list):
        return "invalid", None
    good = [e for e in events if usable(e)]
    if any(e is None for e in events):
        return "aborted", None
    for e in good:
        ms = ts_value(e["timestamp"])
        if ms is None or abs(ms) > 8.64e15:
            return "aborted", None
        p = params_of(e)
        if structured(p.get("screen_name")) or structured(p.get("duration_ms")):
            return "aborted", None
    if good and any(structured(doc.get(f)) for f in OPTIONAL):
        return "aborted", None
    return "ok", (doc, good)


def event_rows(batch_seq, received_at, doc, good):
    rows = []
    for ordinal, e in enumerate(good):
        ts = e["timestamp"]
        raw = ts if isinstance(ts, str) else number_text(ts)
        p = params_of(e)
        dur = p.get("duration_ms")
        if is_number(dur):
            duration = float(dur)
        elif isinstance(dur, str) and PLAIN_DECIMAL.match(dur):
            duration = float(dur)
        else:
            duration = None
        rest = {k: v for k, v in p.items() if k not in ("screen_name", "duration_ms")}
        rows.append(
            {
                "batch_seq": batch_seq,
                "ordinal": ordinal,
                "event_id": f"{doc['device_id']}-{doc['session_id']}-{raw}-{e['name']}-{ordinal}",
                "app_slug": doc["app_slug"],
                "platform": text_value(doc.get("platform")),
                "user_id": text_value(doc.get("user_id")),
                "anonymous_id": doc["device_id"],
                "session_id": doc["session_id"],
                "event_type": e["name"],
                "screen_name": text_value(p.get("screen_name")),
                "duration_ms": duration,
                "properties": rest or None,
                "timestamp_ms": int(ts_value(ts)),
                "app_version": text_value(doc.get("app_version")),
                "os_version": text_value(doc.get("os_version")),
                "received_at": received_at.replace(microsecond=0),
                "raw_timestamp": raw,
            }
        )
    return rows


def ingest(batches, stored_ids):
    """``batches``: ``(batch_seq, received_at, payload)`` rows. Returns receipts and new rows."""
    receipts, candidates = {}, []
    for batch_seq, received_at, payload in sorted(set(batches)):
        if batch_seq in receipts:
            continue
        status, parsed = status_of(payload)
        receipts[batch_seq] = (status, len(parsed[1]) if parsed else None)
        if parsed:
            candidates.extend(event_rows(batch_seq, received_at, *parsed))
    seen = set(stored_ids)
    new_rows = []
    for row in sorted(candidates, key=lambda r: (r["batch_seq"], r["ordinal"])):
        if row["event_id"] in seen:
            continue
        seen.add(row["event_id"])
        new_rows.append(row)
    return receipts, candidates, new_rows


def utc(ts):
    if ts.tzinfo is None:
        return ts.replace(tzinfo=dt.timezone.utc)
    return ts
