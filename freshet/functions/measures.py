"""Helpers for aggregates that can be merged in any order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    format_string,
    hll_sketch_agg,
    raise_error,
    when,
)

MONEY_TYPE = "decimal(28, 2)"
# HyperLogLog sketches with 2^14 registers have a standard error of 0.8 percent and take at most 16 kB.
_SKETCH_BITS = 14


def round_to_cents(amount: Column) -> Column:
    """Round an amount half up to two decimal places, for exact sums. Null, NaN and infinity become 0.

    A finite amount that overflows ``MONEY_TYPE`` fails the job.
    """
    overflow_error = raise_error(
        format_string("The amount %s is too large to be summed exactly.", amount)
    )
    return when(
        F.abs(amount) < float("inf"),
        coalesce(amount.try_cast(MONEY_TYPE), overflow_error),
    ).otherwise(0)


def distinct_count_sketch(values: Column | str) -> Column:
    """Aggregate integers or strings into a mergeable HyperLogLog sketch for approximate distinct counts."""
    return hll_sketch_agg(values, _SKETCH_BITS)
