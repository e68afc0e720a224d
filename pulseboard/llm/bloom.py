"""One-hash Bloom filters as Spark tables.

A filter is a table ``(bucket, bits)`` of 4 KiB bitmaps over 2**FILTER_BITS
slots. It never has more than ``2**FILTER_BITS / 32768`` rows (16 MiB in all), so
it can be broadcast whatever the size of the data. When more keys than slots
go in, more keys pass the test than need to; none is ever missed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 27


def slot(key: Column) -> Column:
    """The 1-based slot of a 64-bit key."""
    return F.pmod(key, F.lit(1 << FILTER_BITS)) + 1


def slots_filter(slots: DataFrame) -> DataFrame:
    """A filter with every slot of the column ``slot`` set."""
    return slots.groupBy(F.bitmap_bucket_number("slot").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")
    )


def with_test(rows: DataFrame, key: Column, bloom: DataFrame, name: str) -> DataFrame:
    """``rows`` with a boolean column ``name``: whether the filter may hold ``key``."""
    bits = bloom.select(F.col("bucket").alias(f"{name}_bucket"), F.col("bits").alias(f"{name}_bits"))
    at = F.bitmap_bit_position(slot(key))
    byte = F.conv(F.hex(F.substring(F.col(f"{name}_bits"), F.shiftright(at, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    hit = F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))
    joined = rows.join(F.broadcast(bits), F.bitmap_bucket_number(slot(key)) == F.col(f"{name}_bucket"), "left")
    return joined.select(*(rows[c] for c in rows.columns), hit.alias(name))
