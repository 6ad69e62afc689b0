"""Tests for parsing, measure, calendar and display functions. The malformed text is synthetic."""

import random
from datetime import date, datetime, timedelta

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tallyhouse.functions import calendar, parsing
from tallyhouse.functions.display import format_display_number
from tallyhouse.functions.hashing import fingerprint
from tallyhouse.functions.measures import money_measures
from tallyhouse.operators.cleaning import parse_columns

CASES = {
    parsing.as_text: {
        "plain": "plain",
        "~": "~",
        " two  words\t\r\n": "two  words",
        "\N{IDEOGRAPHIC SPACE}Caf\xe9\N{NO-BREAK SPACE}": "Caf\xe9",
        "voil\xe0": "voil\xe0",
        "\N{ZERO WIDTH SPACE}x": "\N{ZERO WIDTH SPACE}x",
        "0042": "0042",
        "none": "none",
        " N/A ": None,
        " \t\n": None,
        "": None,
        None: None,
    },
    parsing.as_number: {
        ".05": 0.05,
        "+3": 3.0,
        "4.": 4.0,
        " 5e-2\n": 0.05,
        "-1E2": -100.0,
        **dict.fromkeys(
            [
                "5d",
                "1,5",
                "10%",
                "NaN",
                "inf",
                "1e999",
                "0x10",
                ".",
                "1 2",
                "\N{FULLWIDTH DIGIT ONE}",
                "",
            ]
        ),
    },
    parsing.as_date: {
        "2023-05-04": date(2023, 5, 4),
        "\t2023-5-4 ": date(2023, 5, 4),
        "2024-02-29": date(2024, 2, 29),
        "1677-09-22": date(1677, 9, 22),
        "2262-04-11": date(2262, 4, 11),
        **dict.fromkeys(
            [
                "1677-09-21",
                "9999-12-31",
                "0000-00-00",
                "2023-02-29",
                "2023",
                "04.05.2023",
                "2023-05-04 x",
            ]
        ),
    },
    parsing.as_identifier: {
        "000010": 10,
        " 10.0": 10,
        "10.7": 10,
        "-10.7": -10,
        "1e3": 1000,
        "9223372036854775807": 2**63 - 1,
        "-9223372036854775808": -(2**63),
        **dict.fromkeys(
            [
                "9223372036854775808",
                "-9223372036854775809",
                "9223372036854775808.0",
                "-1e19",
                "draft",
            ]
        ),
    },
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("reader", CASES)
def test_parsing(spark, configure, reader, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    df = spark.createDataFrame(
        pa.table({"raw": list(CASES[reader]), "value": list(CASES[reader])})
    )
    assert dict(parse_columns(df, {"value": reader}).collect()) == CASES[reader]


def test_trims_exactly_the_unicode_whitespace_characters(spark):
    characters = [chr(code) for code in range(0xD800)]
    information_separators = set("\x1c\x1d\x1e\x1f")
    df = spark.createDataFrame(pa.table({"pad": characters})).selectExpr(
        "pad", "concat(pad, 'x', pad) AS value"
    )
    trimmed = (
        parse_columns(df, {"value": parsing.as_text}).filter("value = 'x'").collect()
    )
    assert {row.pad for row in trimmed} == set(
        filter(str.isspace, characters)
    ) - information_separators


def test_unit_cost_uses_binary_floating_point_rounding(spark):
    prices = spark.range(20_000).selectExpr("id / 100D AS net_unit_price")
    costs = prices.withColumn("cost", money_measures()["unit_cost"]).toArrow()
    assert np.array_equal(
        costs["cost"], np.round(costs["net_unit_price"].to_numpy() * 0.58, 2)
    )


def test_calendar_is_unaffected_by_time_zone_with_skipped_day(spark, configure):
    configure({"spark.sql.session.timeZone": "Pacific/Apia"})
    days = [date(2011, 12, 20) + timedelta(offset) for offset in range(400)]
    df = spark.createDataFrame(pa.table({"d": days})).withColumn(
        "key", calendar.date_key("d")
    )
    for day, *attributes in df.withColumns(calendar.calendar_attributes("d")).collect():
        assert attributes[:4] == [
            int(f"{day:%Y%m%d}"),
            day.year,
            (day.month + 2) // 3,
            day.month,
        ]
        assert attributes[4:] == [
            f"{day:%B}",
            day.day,
            f"{day:%A}",
            day.isocalendar().week,
        ]


def test_hour_start_preserves_hour_in_dst_gap(spark):
    row = (
        spark.sql("SELECT TIMESTAMP_NTZ'2025-03-09 02:30:15.5' AS at")
        .select(calendar.hour_start("at"))
        .first()
    )
    assert row[0] == datetime(2025, 3, 9, 2)


@pytest.mark.parametrize("decimals", [1, 2])
def test_display_number_rounds_exact_binary_value(spark, decimals):
    rng = random.Random(1)
    numbers = [
        0.0,
        2.675,
        0.125,
        0.25,
        0.05,
        0.005,
        -0.001,
        -1234.5,
        999.995,
        2**50 + 0.25,
        2**46 + 0.125,
    ]
    numbers += [
        round(rng.uniform(-1, 1) * 10 ** rng.randrange(19), 3) for _ in range(2000)
    ]
    formatted = spark.createDataFrame(pa.table({"x": [*numbers, None]})).select(
        "x", format_display_number(col("x"), decimals)
    )
    assert dict(formatted.collect()) == {None: "nan"} | {
        number: f"{number:,.{decimals}f}" for number in numbers
    }


def test_fingerprint_distinguishes_null_positions_and_column_boundaries(spark):
    df = spark.sql(
        "VALUES ('a', NULL), (NULL, 'a'), ('a', ''), ('', 'a'), ('ab', 'c'), ('a', 'bc') AS t(x, y)"
    )
    assert df.select(fingerprint(["x", "y"])).distinct().count() == 6
