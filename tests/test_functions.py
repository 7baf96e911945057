"""Test the scalar column functions. All malformed values are synthetic test data."""

import csv
import io
import itertools
import random

import pytest
from pyspark.sql.functions import col, transform
from pyspark.sql.types import ByteType, IntegerType, LongType

from basketry.functions import casts, csv_text, labels
from basketry.session import create_local_df


def evaluate(spark, column_fn, values, data_type="string") -> dict:
    df = create_local_df(spark, [(value,) for value in values], f"value {data_type}")
    return dict(df.select("value", column_fn(col("value"))).collect())


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    "data_type, expected",
    [
        (
            LongType(),
            {
                " +07 ": 7,
                "-3": -3,
                str(2**63 - 1): 2**63 - 1,
                str(2**63): None,
                "1.0": None,
                "7\t": None,
            },
        ),
        (
            IntegerType(),
            {
                "-2147483648": -(2**31),
                "2147483648": None,
                "": None,
                " ": None,
                "7\n": None,
                None: None,
            },
        ),
        (ByteType(), {"0": 0, "-0": 0, "127": 127, "128": None, "-1": None, "٣": None}),
    ],
)
def test_parse_strict_integer(spark, configure, ansi, data_type, expected):
    configure({"spark.sql.ansi.enabled": ansi})
    assert (
        evaluate(
            spark, lambda text: casts.parse_strict_integer(text, data_type), expected
        )
        == expected
    )


def test_finite_double(spark):
    expected = {" 7.0 ": 7.0, ".5": 0.5, "5.": 5.0, "-1e1": -10.0}
    expected |= dict.fromkeys(
        ["", ".", "nan", "inf", "-Infinity", "1e999", "1d", "7,0", "0x1p3"]
    )
    assert evaluate(spark, casts.finite_double, expected) == expected


def test_csv_fields_round_trip_through_csv_writer(spark):
    rng = random.Random(1)
    records = [
        ["".join(rng.choices('ab ,"\\é🍎', k=rng.randrange(6))) for _ in range(4)]
        for _ in range(300)
    ]
    records.append(['a,"' * 20_000, "b"])
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    expected = dict(zip(buffer.getvalue().splitlines(), records, strict=True))

    def parse_line(line):
        return transform(csv_text.split_fields(line), csv_text.unquote)

    assert evaluate(spark, parse_line, expected) == expected


def test_field_count_matches_strict_csv_reader_on_all_short_lines(spark):
    def count_fields(line: str) -> int | None:
        try:
            return len(next(csv.reader([line], strict=True)))
        except csv.Error:
            return None

    lines = [
        "".join(chars)
        for length in range(1, 7)
        for chars in itertools.product('a", ', repeat=length)
    ]
    assert evaluate(spark, csv_text.field_count, lines) == {
        line: count_fields(line) for line in lines
    }


def test_null_markers_match_exactly_whether_quoted_or_not(spark):
    expected = {
        "": None,
        '""': None,
        "NA": None,
        '"#N/A"': None,
        "na": "na",
        " NA": " NA",
        '"""NA"""': '"NA"',
    }
    assert evaluate(spark, csv_text.field_value, expected) == expected


def test_time_of_day_boundaries(spark):
    hours_by_label = {
        "Morning": (6, 11),
        "Afternoon": (12, 17),
        "Evening": (18, 22),
        "Night": (0, 5, 23, 24),
    }
    expected = {
        hour: label for label, hours in hours_by_label.items() for hour in hours
    }
    assert evaluate(spark, labels.time_of_day, expected, "tinyint") == expected


def test_user_segment_boundaries(spark):
    expected = {
        4: "Low Frequency",
        5: "Medium Frequency",
        9: "Medium Frequency",
        10: "High Frequency",
    }
    assert evaluate(spark, labels.user_segment, expected, "bigint") == expected


def test_order_category_ignores_case_and_trailing_spaces_only(spark):
    expected = {
        "prior": 1,
        "Prior  ": 1,
        "TRAIN": 2,
        "test": 3,
        " prior": 0,
        "prior\t": 0,
        "other": 0,
        None: 0,
    }
    assert evaluate(spark, labels.order_category_id, expected) == expected


def test_matches_name_is_literal_except_for_case_and_trailing_spaces(spark):
    name = "Äpfel (1.5 kg) #2 & \\E 🍎"
    expected = {name.upper() + "  ": True, name.lower(): True, None: None}
    expected |= dict.fromkeys(
        [" " + name, name + "\n", name + "s", name.replace(".", ",")], False
    )
    assert (
        evaluate(spark, lambda text: labels.matches_name(text, name + " "), expected)
        == expected
    )


def test_time_slot_id_does_not_overflow(spark):
    expected = {3: 303, 127: 12827, None: None}
    assert (
        evaluate(
            spark, lambda value: labels.time_slot_id(value, value), expected, "tinyint"
        )
        == expected
    )
