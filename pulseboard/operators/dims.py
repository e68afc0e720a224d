"""Small dimension tables: size-checked broadcasts and literal lists.

A dimension is broadcast, or turned into a literal list that Parquet can use
as a pushed filter, only after its row count is checked against a bound. Past
the bound the same result comes from an ordinary shuffled join instead. Only a
funnel has a fixed limit: one of over ``MAX_FUNNEL_STEPS`` steps is refused.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Upper bounds on the dimension tables that are shipped to every task.
MAX_FUNNEL_STEPS = 1_000
MAX_ERROR_TYPES = 10_000
MAX_TAXONOMY_ROWS = 100_000
MAX_SUBSCRIPTIONS = 1_000_000


def bounded_rows(df: DataFrame, limit: int, what: str) -> list:
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"{what} has more than {limit} rows; refusing to ship it to every task")
    return rows


def fits(df: DataFrame, limit: int) -> bool:
    """True when ``df`` has at most ``limit`` rows (reads at most ``limit + 1``)."""
    return df.limit(limit + 1).count() <= limit


def sized_broadcast(df: DataFrame, limit: int, what: str) -> DataFrame:
    """``broadcast(df)`` when it holds at most ``limit`` rows, else ``df`` for a shuffled join."""
    return F.broadcast(df) if fits(df, limit) else df


def funnel_steps(steps: DataFrame) -> list[tuple[int, str, str]]:
    """Funnel steps as ``(step_no, step, label)`` in step order."""
    rows = bounded_rows(steps.select("step_no", "step", "label"), MAX_FUNNEL_STEPS, "funnel_steps")
    return sorted(((r.step_no, r.step, r.label) for r in rows), key=lambda r: r[0])


def error_types(errors: DataFrame) -> list[str]:
    rows = bounded_rows(errors.select("event_type").distinct(), MAX_ERROR_TYPES, "error_types")
    return sorted(r.event_type for r in rows if r.event_type is not None)


def error_type_keys(errors: DataFrame) -> DataFrame:
    return errors.select(F.col("event_type").alias("error_type__")).where(F.col("error_type__").isNotNull()).distinct()


def keep_error_types(events: DataFrame, errors: DataFrame, keep: bool = True) -> DataFrame:
    """Rows whose type is (``keep``) or is not (``not keep``) an error type.

    A short error list becomes a literal ``IN`` filter that reaches the Parquet
    scan; a long one is applied as a semi or anti join.
    """
    keys = error_type_keys(errors)
    rows = keys.limit(MAX_ERROR_TYPES + 1).collect()
    if len(rows) <= MAX_ERROR_TYPES:
        listed = F.col("event_type").isin(sorted(r.error_type__ for r in rows))
        return events.where(listed if keep else ~listed)
    how = "left_semi" if keep else "left_anti"
    return events.join(keys, events.event_type == keys.error_type__, how)


def steps_literal(steps: list[tuple[int, str, str]]):
    """The funnel steps as a literal array of ``struct(step_no, step, label)``."""
    return F.array(
        *[
            F.struct(F.lit(no).cast("int").alias("step_no"), F.lit(step).alias("step"), F.lit(label).alias("label"))
            for no, step, label in steps
        ]
    )
