"""Display helpers: labels, UTC timestamps as text and rounded seconds."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MS_PER_DAY = 86_400_000


def labelize(text: Column) -> Column:
    """Readable label of a key or event type.

    ``_`` becomes a space, then every ASCII lower-case letter that is not
    preceded by an ASCII letter or digit is upper-cased; nothing else changes
    (``item_ID`` gives ``Item ID``, ``2fa_ok`` gives ``2fa Ok``).
    """
    spaced = F.regexp_replace(text, "_", " ")
    pieces = F.split(spaced, "(?<![A-Za-z0-9])(?=[a-z])")
    capitalised = F.transform(
        pieces,
        lambda p: F.when(
            p.rlike("^[a-z]"), F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30))
        ).otherwise(p),
    )
    return F.when(text.isNotNull(), F.array_join(capitalised, ""))


def iso_utc(ts: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.SSSZ`` in UTC, whatever the session time zone.

    Built from epoch milliseconds so no time-zone rule of the session applies.
    """
    ms = F.unix_millis(ts)
    day = F.floor(ms / _MS_PER_DAY)
    of_day = ms - day * _MS_PER_DAY
    return F.when(
        ts.isNotNull(),
        F.format_string(
            "%sT%02d:%02d:%02d.%03dZ",
            F.date_from_unix_date(day.cast("int")).cast("string"),
            (of_day / 3_600_000).cast("int"),
            ((of_day % 3_600_000) / 60_000).cast("int"),
            ((of_day % 60_000) / 1000).cast("int"),
            (of_day % 1000).cast("int"),
        ),
    )


def ms_to_seconds_1dp(ms: Column) -> Column:
    """Milliseconds to seconds with one decimal, halves away from zero (1150 gives 1.2)."""
    return F.signum(ms) * F.floor(F.abs(ms) / 100 + 0.5) / 10
