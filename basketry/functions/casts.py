"""Strict casts from strings to numeric types.

Spark's built-in casts accept malformed input ('1d', 'nan', tab padding) and depend on ANSI mode, so values are
validated against an explicit regex first.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import substring, when
from pyspark.sql.types import ByteType, IntegralType

INTEGER_PATTERN = r"^ *+[+-]?[0-9]++ *+\z"
DECIMAL_PATTERN = r"^ *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"


def parse_strict_integer(text: Column, data_type: IntegralType) -> Column:
    """Parse ``text`` as an integer, returning null if it is malformed or out of range. Bytes must be non-negative."""
    # The cast is only lenient about padding, so values that start and end with a digit can skip the slower regex.
    has_digit_ends = (
        (text >= "0") & (text < ":") & substring(text, -1, 1).between("0", "9")
    )
    number = text.try_cast(data_type)
    well_formed = has_digit_ends | text.rlike(INTEGER_PATTERN)
    return when(
        well_formed & (number >= 0) if isinstance(data_type, ByteType) else well_formed,
        number,
    )


def finite_double(text: Column) -> Column:
    """Parse ``text`` as a finite double, or return null. NaN and infinity would propagate into averages."""
    number = text.try_cast("double")
    return when(text.rlike(DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)
