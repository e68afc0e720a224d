"""Ingest of raw JSON event batches into store rows.

Each landing row ``(batch_seq, received_at, payload)`` is parsed once to
VARIANT. Validation, the all-or-nothing check and the choice of usable events
are higher-order functions over the ``events`` array of that one row, so the
whole path up to the event key is one narrow stage with no shuffle. Only
deduplication shuffles, on ``event_id``.

Batch statuses, first match wins: ``too_large``, ``malformed``, ``invalid``,
``aborted``, ``ok``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import schema
from ..functions import json as J
from ..sources.store import max_event_id_from

# Largest accepted request body, in UTF-8 bytes.
MAX_BODY_BYTES = 2 * 1024 * 1024

# Bits of an id that hold the ordinal of an event within its batch. A body of
# at most 2 MiB holds far fewer than 2**20 events.
ORDINAL_BITS = 20

REQUIRED_TEXT_FIELDS = ("app_slug", "device_id", "session_id")
OPTIONAL_TEXT_FIELDS = ("user_id", "platform", "app_version", "os_version")
PROMOTED_PARAMS = ("screen_name", "duration_ms")


def _name(e: Column) -> Column:
    return J.field(e, "$.name")


def _ts(e: Column) -> Column:
    return J.field(e, "$.timestamp")


def is_usable(e: Column) -> Column:
    """An object whose name is a non-empty string and whose timestamp is a number or string."""
    name = _name(e)
    return F.coalesce(
        (J.kind(name) == "string")
        & (F.try_variant_get(name, "$", "string") != "")
        & J.kind(_ts(e)).isin("number", "string"),
        F.lit(False),
    )


def raw_timestamp(e: Column) -> Column:
    """The timestamp as text: strings as sent, numbers as JavaScript prints them."""
    ts = _ts(e)
    return F.when(J.kind(ts) == "string", F.try_variant_get(ts, "$", "string")).otherwise(J.number_text(ts))


def timestamp_ms(e: Column) -> Column:
    """Numeric value of the timestamp in milliseconds as a double; ``""`` means 0.

    Text that is not a plain decimal number gives NULL (such events poison
    their batch).
    """
    ts = _ts(e)
    text = F.try_variant_get(ts, "$", "string")
    return (
        F.when(J.kind(ts) == "number", F.try_variant_get(ts, "$", "double"))
        .when(text == "", F.lit(0.0))
        .when(J.is_plain_decimal(text), text.cast("double"))
    )


def _bad_timestamp(e: Column) -> Column:
    ms = timestamp_ms(e)
    return ms.isNull() | (F.abs(ms) > F.lit(J.MAX_EPOCH_MS))


def _bad_params(e: Column) -> Column:
    return J.is_structured(J.field(e, "$.params.screen_name")) | J.is_structured(J.field(e, "$.params.duration_ms"))


def parse_batches(batches: DataFrame, keep_payload: bool = False, max_bytes: int = MAX_BODY_BYTES) -> DataFrame:
    """Per landing row: size, read status, final status, envelope and usable events.

    Output columns: ``batch_seq, received_at, [payload,] payload_bytes,
    read_status, status``, the envelope as text (``app_slug, anonymous_id,
    session_id, user_id, platform, app_version, os_version``) and ``usable``
    (``array<variant>``), the usable events in array order. Envelope and
    events are set only when the status is ``ok``.

    Each step is its own projection over named columns, so the array scans are
    evaluated once per row rather than once per column that depends on them.
    """
    payload = F.col("payload")
    keep = ["payload"] if keep_payload else []
    payload_bytes = F.octet_length(payload).cast("bigint")
    parsed = batches.select(
        "batch_seq",
        "received_at",
        "payload",
        payload_bytes.alias("payload_bytes"),
        F.when(payload_bytes <= max_bytes, J.parse_single_json(payload)).alias("doc"),
    )
    doc = F.col("doc")
    read_status = (
        F.when(F.col("payload_bytes") > max_bytes, "too_large").when(doc.isNull(), "malformed").otherwise("parsed")
    )
    is_object = F.substring(F.trim(payload, F.lit(" \t\n\r")), 1, 1) == "{"
    events = F.try_variant_get(doc, "$.events", "array<variant>")
    valid = is_object & events.isNotNull()
    for f in REQUIRED_TEXT_FIELDS:
        valid = valid & F.coalesce(
            (J.kind(J.field(doc, f"$.{f}")) == "string") & (F.try_variant_get(doc, f"$.{f}", "string") != ""),
            F.lit(False),
        )
    envelope_bad = F.lit(False)
    for f in OPTIONAL_TEXT_FIELDS:
        envelope_bad = envelope_bad | J.is_structured(J.field(doc, f"$.{f}"))

    checked = parsed.select(
        "batch_seq",
        "received_at",
        *keep,
        "payload_bytes",
        "doc",
        read_status.alias("read_status"),
        F.when(doc.isNotNull() & valid, events).alias("events"),
        envelope_bad.alias("envelope_bad"),
    )
    ev = F.col("events")
    scanned = checked.select(
        "batch_seq",
        "received_at",
        *keep,
        "payload_bytes",
        "doc",
        "read_status",
        "events",
        F.filter(ev, is_usable).alias("usable"),
        F.exists(ev, lambda e: F.is_variant_null(e)).alias("has_null"),
        F.exists(ev, lambda e: is_usable(e) & (_bad_timestamp(e) | _bad_params(e))).alias("has_bad_event"),
        "envelope_bad",
    )
    poisoned = F.col("has_null") | F.col("has_bad_event") | ((F.size("usable") > 0) & F.col("envelope_bad"))
    status = (
        F.when(F.col("read_status") != "parsed", F.col("read_status"))
        .when(F.col("events").isNull(), "invalid")
        .when(poisoned, "aborted")
        .otherwise("ok")
    )
    with_status = scanned.select(
        "batch_seq", "received_at", *keep, "payload_bytes", "read_status", "doc", "usable", status.alias("status")
    )
    ok = F.col("status") == "ok"
    envelope = [F.when(ok, c).alias(name) for name, c in _envelope_columns(doc).items()]
    return with_status.select(
        "batch_seq",
        "received_at",
        *keep,
        "payload_bytes",
        "read_status",
        "status",
        *envelope,
        F.when(ok, F.col("usable")).alias("usable"),
    )


def read_batches(batches: DataFrame, max_bytes: int = MAX_BODY_BYTES) -> DataFrame:
    """Size and read status of every distinct batch; bodies over ``max_bytes`` are not parsed."""
    payload_bytes = F.octet_length("payload").cast("bigint")
    parsed_ok = J.parse_single_json(F.col("payload")).isNotNull()
    status = (
        F.when(payload_bytes > max_bytes, "too_large").when(~parsed_ok, "malformed").otherwise("parsed")
    )
    return batches.select(
        "batch_seq", "received_at", payload_bytes.alias("payload_bytes"), status.alias("read_status")
    ).dropDuplicates(["batch_seq"])


def validate_batches(batches: DataFrame) -> DataFrame:
    """``too_large`` / ``malformed`` from reading, else ``invalid`` or ``valid`` by envelope types."""
    p = parse_batches(batches)
    status = F.when(F.col("status").isin("aborted", "ok"), "valid").otherwise(F.col("status"))
    return p.select("batch_seq", status.alias("status")).dropDuplicates(["batch_seq"])


def reject_poisoned_batches(batches: DataFrame) -> DataFrame:
    """Valid batches discarded whole because one element cannot be stored."""
    per_batch = parse_batches(batches).select("batch_seq", "status").dropDuplicates(["batch_seq"])
    return per_batch.where(F.col("status") == "aborted").select("batch_seq")


def ingest_receipts_of(parsed: DataFrame) -> DataFrame:
    return parsed.select(
        "batch_seq",
        "status",
        F.when(F.col("status") == "ok", F.size("usable")).cast("int").alias("received"),
    ).dropDuplicates(["batch_seq"])


def ingest_receipts(batches: DataFrame) -> DataFrame:
    """Final status of every distinct batch and its number of usable events (``ok`` only)."""
    return ingest_receipts_of(parse_batches(batches))


def receipt_summary(receipts: DataFrame) -> DataFrame:
    """Batches per status and, for ``ok``, the events they delivered."""
    return receipts.groupBy("status").agg(
        F.count(F.lit(1)).alias("batches"),
        F.when(F.col("status") == "ok", F.sum("received")).cast("bigint").alias("received"),
    )


def quarantine_batches(batches: DataFrame) -> DataFrame:
    """Every batch that was not accepted, with its raw body and reason.

    Accepted rows drop their payload before the shuffle that removes
    redelivered copies, so only rejected bodies move.
    """
    parsed = parse_batches(batches, keep_payload=True)
    per_batch = parsed.select(
        "batch_seq", "received_at", "status", F.when(F.col("status") != "ok", F.col("payload")).alias("payload")
    ).dropDuplicates(["batch_seq"])
    return per_batch.where(F.col("status") != "ok")


ENVELOPE_COLUMNS = ("app_slug", "anonymous_id", "session_id", *OPTIONAL_TEXT_FIELDS)


def usable_events(parsed: DataFrame) -> DataFrame:
    """One row per usable event of an ``ok`` batch, with its ordinal among usable events.

    ``usable`` is null unless the batch is ``ok``. The outer explode plus a
    filter on its output keeps every predicate above the generator: a filter on
    ``usable`` itself (written or inferred for a plain explode) would be pushed
    below the parse and repeat it once per dependent column.
    """
    exploded = parsed.select(
        "batch_seq", "received_at", *ENVELOPE_COLUMNS, F.posexplode_outer("usable").alias("ordinal", "e")
    )
    return exploded.where(F.col("ordinal").isNotNull())


def keep_valid_events(batches: DataFrame) -> DataFrame:
    rows = usable_events(parse_batches(batches))
    return rows.select(
        "batch_seq",
        F.col("ordinal").cast("int").alias("ordinal"),
        F.try_variant_get(_name(F.col("e")), "$", "string").alias("name"),
        raw_timestamp(F.col("e")).alias("raw_timestamp"),
    ).dropDuplicates(["batch_seq", "ordinal"])


def _envelope_columns(doc: Column) -> dict[str, Column]:
    cols = {
        "app_slug": F.try_variant_get(doc, "$.app_slug", "string"),
        "anonymous_id": F.try_variant_get(doc, "$.device_id", "string"),
        "session_id": F.try_variant_get(doc, "$.session_id", "string"),
    }
    for f in OPTIONAL_TEXT_FIELDS:
        cols[f] = J.text_value(J.field(doc, f"$.{f}"))
    return cols


def _residual_properties(e: Column) -> Column:
    params = F.try_variant_get(e, "$.params", "map<string,variant>")
    rest = F.map_filter(params, lambda k, _: ~k.isin(*PROMOTED_PARAMS))
    return F.when(F.size(rest) > 0, F.to_json(rest))


def event_rows(usable: DataFrame, id_offset: int = 0, keep: tuple[str, ...] = ()) -> DataFrame:
    """Store rows of usable events: envelope, promoted params, key, time and arrival id.

    ``id = (batch_seq << 20) + ordinal + id_offset`` orders rows by
    ``(batch_seq, ordinal)``; callers pick ``id_offset`` so ids lie above the store.
    Columns named in ``keep`` are passed through. The event's fields are read
    once, typed once, and only then turned into columns.
    """
    e = F.col("e")
    base = [*keep, "batch_seq", "ordinal", "received_at", *ENVELOPE_COLUMNS]
    fields = usable.select(
        *base,
        F.try_variant_get(_name(e), "$", "string").alias("name"),
        _ts(e).alias("ts_v"),
        J.field(e, "$.params.screen_name").alias("screen_v"),
        J.field(e, "$.params.duration_ms").alias("duration_v"),
        _residual_properties(e).alias("properties"),
    )
    typed = fields.select(
        *base,
        "name",
        "properties",
        "ts_v",
        "screen_v",
        "duration_v",
        J.kind(F.col("ts_v")).alias("ts_kind"),
        J.kind(F.col("screen_v")).alias("screen_kind"),
        J.kind(F.col("duration_v")).alias("duration_kind"),
        F.try_variant_get("ts_v", "$", "string").alias("ts_text"),
        F.try_variant_get("duration_v", "$", "string").alias("duration_text"),
    )
    ts_number = F.col("ts_kind") == "number"
    ts_text = F.col("ts_text")
    raw_ts = F.when(ts_number, J.number_text(F.col("ts_v"))).otherwise(ts_text)
    ts_ms = (
        F.when(ts_number, F.try_variant_get("ts_v", "$", "double"))
        .when(ts_text == "", F.lit(0.0))
        .when(J.is_plain_decimal(ts_text), ts_text.cast("double"))
    )
    screen = F.when(F.col("screen_kind") == "string", F.try_variant_get("screen_v", "$", "string")).when(
        F.col("screen_kind") == "number", J.number_text(F.col("screen_v"))
    )
    duration_text = F.col("duration_text")
    duration = F.when(F.col("duration_kind") == "number", F.try_variant_get("duration_v", "$", "double")).when(
        (F.col("duration_kind") == "string") & J.is_plain_decimal(duration_text), duration_text.cast("double")
    )
    parts = typed.select(
        *base,
        "name",
        "properties",
        raw_ts.alias("raw_ts"),
        ts_ms.alias("ts_ms"),
        screen.alias("screen_name"),
        duration.alias("duration_ms"),
    )
    event_id = F.concat_ws(
        "-", "anonymous_id", "session_id", "raw_ts", "name", F.col("ordinal").cast("string")
    )
    arrival = F.shiftleft(F.col("batch_seq"), ORDINAL_BITS) + F.col("ordinal") + F.lit(id_offset)
    return parts.select(
        *keep,
        "batch_seq",
        F.col("ordinal").cast("int").alias("ordinal"),
        arrival.alias("id"),
        event_id.alias("event_id"),
        "app_slug",
        "platform",
        "user_id",
        "anonymous_id",
        "session_id",
        F.col("name").alias("event_type"),
        "screen_name",
        "duration_ms",
        "properties",
        F.timestamp_millis(F.col("ts_ms").cast("bigint")).alias("timestamp"),
        "app_version",
        "os_version",
        F.date_trunc("second", F.col("received_at")).alias("received_at"),
        F.col("received_at").alias("batch_received_at"),
    )


def landed_rows(parsed: DataFrame, id_offset: int = 0) -> DataFrame:
    """From parsed batches: one row per usable event, plus one row (with a null
    ``ordinal``) for every batch that has none.

    Every row carries its batch's ``status`` and ``received`` count, so both
    the receipts and the candidate events come from this single table.
    """
    received = F.when(F.col("status") == "ok", F.size("usable")).cast("int")
    exploded = parsed.select(
        "batch_seq",
        "received_at",
        "status",
        received.alias("received"),
        *ENVELOPE_COLUMNS,
        F.posexplode_outer("usable").alias("ordinal", "e"),
    )
    return event_rows(exploded, id_offset, keep=("status", "received"))


def receipts_of_landed(landed: DataFrame) -> DataFrame:
    first_rows = landed.where(F.col("ordinal").isNull() | (F.col("ordinal") == 0))
    return first_rows.select("batch_seq", "status", "received").dropDuplicates(["batch_seq"])


def candidate_events(batches: DataFrame, id_offset: int = 0) -> DataFrame:
    """Every usable event of every ``ok`` landing row, as a store row plus its position."""
    return event_rows(usable_events(parse_batches(batches)), id_offset)


def flatten_events(batches: DataFrame) -> DataFrame:
    return candidate_events(batches).select(
        "batch_seq", "ordinal", "app_slug", "platform", "user_id", "anonymous_id", "session_id", "event_type",
        "app_version", "os_version", F.col("batch_received_at").alias("received_at"),
    ).dropDuplicates(["batch_seq", "ordinal"])


def promote_params(batches: DataFrame) -> DataFrame:
    return candidate_events(batches).select("batch_seq", "ordinal", "screen_name", "duration_ms").dropDuplicates(
        ["batch_seq", "ordinal"]
    )


def residual_properties(batches: DataFrame) -> DataFrame:
    return candidate_events(batches).select("batch_seq", "ordinal", "properties").dropDuplicates(
        ["batch_seq", "ordinal"]
    )


def assign_event_ids(batches: DataFrame) -> DataFrame:
    return candidate_events(batches).select("batch_seq", "ordinal", "event_id").dropDuplicates(["batch_seq", "ordinal"])


def normalize_timestamps(batches: DataFrame) -> DataFrame:
    return candidate_events(batches).select("batch_seq", "ordinal", "timestamp").dropDuplicates(
        ["batch_seq", "ordinal"]
    )


def arrival_offset(min_batch_seq: int | None, store_max_id: int | None) -> int:
    """Smallest non-negative shift that puts new ids above every stored id."""
    if min_batch_seq is None or store_max_id is None:
        return 0
    return max(0, store_max_id + 1 - (min_batch_seq << ORDINAL_BITS))


def store_offset(batches: DataFrame, stored: DataFrame) -> int:
    """The id shift for ``batches`` against ``stored``, reading only stored ids that could clash.

    Only stored ids at or above the smallest new id matter; asking for those
    alone lets Parquet statistics skip the rest of the store.
    """
    min_seq = batches.agg(F.min("batch_seq")).first()[0]
    if min_seq is None:
        return 0
    return arrival_offset(min_seq, max_event_id_from(stored, min_seq << ORDINAL_BITS))


def stamp_arrival(batches: DataFrame, stored: DataFrame) -> DataFrame:
    """Arrival id and receive time (to the second) of every usable event, ids above the store."""
    rows = candidate_events(batches, store_offset(batches, stored))
    return rows.select("batch_seq", "ordinal", "id", "received_at").dropDuplicates(["batch_seq", "ordinal"])


def first_arrivals(candidates: DataFrame) -> DataFrame:
    """The earliest candidate per ``event_id`` by ``(batch_seq, ordinal)``.

    ``row_number() == 1`` is planned with a partial window group limit before
    the shuffle, so repeated keys (redelivered or retried batches) are cut down
    on the map side.
    """
    earliest = Window.partitionBy("event_id").orderBy("batch_seq", "ordinal")
    return candidates.withColumn("rank__", F.row_number().over(earliest)).where(F.col("rank__") == 1).drop("rank__")


def not_in_store(candidates: DataFrame, stored: DataFrame, broadcast_keys: bool = False) -> DataFrame:
    """Candidates whose ``event_id`` is absent from the store.

    With ``broadcast_keys`` the (size-checked) candidate keys are broadcast to
    the store scan to find the few stored keys that collide, so the store is
    read (one column) but never shuffled; otherwise a shuffled anti join is used.
    """
    store_keys = stored.select("event_id")
    if broadcast_keys:
        keys = F.broadcast(candidates.select("event_id"))
        store_keys = store_keys.join(keys, "event_id", "left_semi")
    return candidates.join(store_keys, "event_id", "left_anti")


def dedupe_events(candidates: DataFrame, stored: DataFrame, broadcast_keys: bool = False) -> DataFrame:
    """First arrival of each key within the candidates and against the whole store, across apps.

    The stored keys that collide are found from the raw candidate keys (the
    same key set as the first arrivals), so the window runs once.
    """
    store_keys = stored.select("event_id")
    if broadcast_keys:
        keys = F.broadcast(candidates.select("event_id"))
        store_keys = store_keys.join(keys, "event_id", "left_semi")
    return first_arrivals(candidates).join(store_keys, "event_id", "left_anti")


def colliding_store_keys(candidates: DataFrame, stored: DataFrame) -> DataFrame:
    """Distinct stored keys that also occur among the candidates.

    Only the store's ``event_id`` column is read, and only colliding keys
    leave the scan's join; the planner broadcasts the candidate keys when its
    size estimate allows.
    """
    keys = candidates.select("event_id").distinct()
    return stored.select("event_id").join(keys, "event_id", "left_semi").distinct()


def duplicate_drops(candidates: DataFrame, stored: DataFrame, receipts: DataFrame) -> DataFrame:
    """Per accepted batch: delivered, stored, dropped as stored history, dropped as earlier new events.

    The first arrival per key is a partial (map-side combined) minimum, joined
    back to the candidate rows on the key; a hot key makes a skewed join
    partition, which adaptive execution splits, rather than one task sorting it.
    """
    keyed = candidates.select("batch_seq", "ordinal", "event_id").dropDuplicates(["batch_seq", "ordinal"])
    first = keyed.groupBy("event_id").agg(F.min(F.struct("batch_seq", "ordinal")).alias("first__"))
    colliding = colliding_store_keys(candidates, stored).withColumn("in_store__", F.lit(True))
    flagged = keyed.join(first, "event_id").join(colliding, "event_id", "left").select(
        "batch_seq",
        F.col("in_store__").isNotNull().alias("in_store"),
        (F.struct("batch_seq", "ordinal") == F.col("first__")).alias("is_first"),
    )
    per_batch = flagged.groupBy("batch_seq").agg(
        F.sum(F.when(~F.col("in_store") & F.col("is_first"), 1).otherwise(0)).alias("stored"),
        F.sum(F.when(F.col("in_store"), 1).otherwise(0)).alias("dropped_in_store"),
        F.sum(F.when(~F.col("in_store") & ~F.col("is_first"), 1).otherwise(0)).alias("dropped_in_input"),
    )
    ok = receipts.where(F.col("status") == "ok").select("batch_seq", F.col("received").cast("bigint").alias("received"))
    return ok.join(per_batch, "batch_seq", "left").select(
        "batch_seq",
        "received",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("stored", "dropped_in_store", "dropped_in_input")],
    )


def key_collisions(candidates: DataFrame, stored: DataFrame) -> DataFrame:
    """Event keys seen under two or more apps, with the app whose arrival the store keeps.

    Store rows rank before every candidate; among candidates the smallest
    ``(batch_seq, ordinal)`` wins. Only stored rows whose key is among the
    candidates take part (a key seen only in the store has one app). Stored
    rows and candidates are stacked and grouped once by key; the per-key app set is bounded by the number of apps
    and is combined on the map side before the shuffle.
    """
    candidate_keys = candidates.select("event_id").distinct()
    stored_rows = stored.join(candidate_keys, "event_id", "left_semi").select(
        "event_id", "app_slug", F.lit(0).alias("src"), F.col("id").alias("k1"), F.lit(0).cast("int").alias("k2")
    )
    new_rows = candidates.select(
        "event_id", "app_slug", F.lit(1).alias("src"), F.col("batch_seq").alias("k1"), F.col("ordinal").alias("k2")
    )
    per_key = stored_rows.unionByName(new_rows).groupBy("event_id").agg(
        F.collect_set("app_slug").alias("app_set"),
        F.min(F.struct("src", "k1", "k2", "app_slug")).alias("first__"),
    )
    return per_key.where(F.size("app_set") >= 2).select(
        "event_id",
        F.size("app_set").cast("int").alias("n_apps"),
        F.sort_array("app_set").alias("apps"),
        F.col("first__.app_slug").alias("kept_app"),
    )


def store_rows(rows: DataFrame) -> DataFrame:
    """Just the 15 store columns, in store order."""
    return rows.select(*schema.EVENT_COLUMNS)
