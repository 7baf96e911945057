"""Dimension keys and reporting labels for orders, customers and products."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, substring, when

UNKNOWN_LABEL = "Unknown"
MAX_LABEL_LENGTH = 100

# Day-of-week values that count as the weekend in the current and v1 star schemas.
WEEKEND_DAYS = (0, 6)
WEEKEND_DAYS_V1 = (0, 1)

# Name, start hour and end hour (inclusive) of each daypart; all other hours are night.
DAYPARTS = (("Morning", 6, 11), ("Afternoon", 12, 17), ("Evening", 18, 22))

# Minimum order counts for the high- and medium-frequency customer segments.
HIGH_FREQUENCY_MIN_ORDERS = 10
MEDIUM_FREQUENCY_MIN_ORDERS = 5

# Order category ids, the eval_set values that map to them, and their display names.
PRIOR, TRAIN, TEST, UNCATEGORISED = 1, 2, 3, 0
CATEGORY_BY_EVAL_SET = {"prior": PRIOR, "train": TRAIN, "test": TEST}
CATEGORY_NAMES = {
    PRIOR: "Historical Order (Prior)",
    TRAIN: "Latest Order (Train)",
    TEST: "Prediction Target (Test)",
    UNCATEGORISED: UNKNOWN_LABEL,
}


def matches_name(text: Column, name: str) -> Column:
    """Return whether ``text`` equals ``name``, ignoring case and trailing spaces."""
    # Use a regex because the first lower() call in a JVM takes seconds to load the case-mapping tables.
    return text.rlike(rf"(?iu)^{re.escape(name.rstrip(' '))} *\z")


def category_label(name: Column) -> Column:
    """Return a department or aisle name truncated to ``MAX_LABEL_LENGTH``, or 'Unknown' if it is null."""
    return substring(coalesce(name, lit(UNKNOWN_LABEL)), 1, MAX_LABEL_LENGTH)


def time_slot_id(weekday: Column, hour: Column) -> Column:
    """Return the key for a weekday and hour, such as 314 for 14:00 on day 3, or null if either is null."""
    return (weekday.cast("int") * 100 + hour).cast("smallint")


def day_type(weekday: Column, weekend_days: Sequence[int] = WEEKEND_DAYS) -> Column:
    """Classify a day of the week as 'Weekend' or 'Weekday'."""
    return when(weekday.isin(*weekend_days), "Weekend").otherwise("Weekday")


def time_of_day(hour: Column) -> Column:
    """Bucket an hour into 'Morning', 'Afternoon', 'Evening' or 'Night'."""
    return coalesce(
        *(when(hour.between(start, end), name) for name, start, end in DAYPARTS),
        lit("Night"),
    )


def user_segment(
    orders: Column,
    high: int = HIGH_FREQUENCY_MIN_ORDERS,
    medium: int = MEDIUM_FREQUENCY_MIN_ORDERS,
) -> Column:
    """Map a customer's order count to a frequency segment."""
    return (
        when(orders >= high, "High Frequency")
        .when(orders >= medium, "Medium Frequency")
        .otherwise("Low Frequency")
    )


def order_category_id(eval_set: Column) -> Column:
    """Map ``eval_set`` to a category id, ignoring case and trailing spaces. Unrecognised values map to 0."""
    matches = (
        when(matches_name(eval_set, name), category)
        for name, category in CATEGORY_BY_EVAL_SET.items()
    )
    return coalesce(*matches, lit(UNCATEGORISED)).cast("tinyint")
