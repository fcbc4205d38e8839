"""Parse purchase times encoded as a day index and an HHMMSS integer without leading zeros."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    floor,
    length,
    lit,
    lpad,
    pmod,
    try_add,
    try_multiply,
    when,
)

HOUR = 3600
DAY = 86400


def zero_pad(number: Column, width: int = 6) -> Column:
    """Format a number as a string, zero-padded after any sign. Longer numbers are not truncated."""
    text = number.cast("string")
    padded_negative = concat(lit("-"), lpad(text.substr(2, width), width - 1, "0"))
    return (
        when(length(text) >= width, text)
        .when(number < 0, padded_negative)
        .otherwise(lpad(text, width, "0"))
    )


def split_hhmmss(hhmmss: Column) -> tuple[Column, Column, Column]:
    """Return the hour, minute and second components, each in seconds; null for negative input.

    Only the first six digits are used, and component ranges are not validated.
    """
    leading_digits = hhmmss.cast("string").substr(1, 6).cast("long")
    digits = when(hhmmss > 999999, leading_digits).when(hhmmss >= 0, hhmmss)
    return floor(digits / 10000) * HOUR, floor(digits / 100) % 100 * 60, digits % 100


def to_absolute_seconds(day: Column, hhmmss: Column) -> Column:
    """Convert a day index and an HHMMSS time to seconds since the start of day 0."""
    hours, minutes, seconds = split_hhmmss(hhmmss)
    return try_add(try_multiply(day, lit(DAY)), hours + minutes + seconds)


def is_invalid_hhmmss(hhmmss: Column) -> Column:
    return (
        (hhmmss < 0)
        | (hhmmss > 235959)
        | (hhmmss % 10000 >= 6000)
        | (hhmmss % 100 >= 60)
    )


def floor_to_period(t: Column, period_seconds: int) -> Column:
    """Floor ``t`` to the start of its hour, day or other period, including times before day 0."""
    return t - pmod(t, lit(period_seconds))


def with_time(
    df: DataFrame, day_col: str = "locdt", time_col: str = "loctm"
) -> DataFrame:
    """Add ``t``, the purchase time in absolute seconds."""
    return df.withColumn("t", to_absolute_seconds(col(day_col), col(time_col)))
