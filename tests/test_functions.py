"""Tests for the column expressions, focusing on edge cases where lenient parsing would differ."""

from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from buslake.functions import clock, geo, json_values, names, text
from tests.support import after_noon, make_df, collect_rows


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


def apply_to_values(spark, function, values, data_type="string") -> dict:
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return dict(
        collect_rows(df.select("value", function(F.col("value")).alias("result")))
    )


@pytest.mark.parametrize(
    ("function", "good", "bad"),
    [
        (
            text.passenger_count,
            {"12": 12, "12.0": 12, "-3": -3, "007": 7, "-2147483648": -(2**31)},
            ["12.5", "12.00", "1,204", " 1", "1\n", "+1", "", "2147483648", "١٢"],
        ),
        (
            text.service_date,
            {"29/02/2024": date(2024, 2, 29)},
            ["29/02/2023", "1/2/2024", "2024-02-01", "01/02/2024 ", "01/01/0000"],
        ),
        (text.compact_date, {"20241231": date(2024, 12, 31)}, ["20240231", "2024121"]),
        (
            text.clock_time,
            {"00:00": "00:00:00", "23:59": "23:59:00"},
            ["24:00", "7:05", "07:05:00"],
        ),
        (
            text.price,
            {"4.4": Decimal("4.4"), "0": Decimal(0)},
            ["1e2", "4,40", "1000000"],
        ),
        (
            text.csv_fields,
            {'"a ""b"", c",,d\\, "e"': ['a "b", c', None, "d\\", ' "e"'], '""': [None]},
            ['"cut', '"a"b'],
        ),
        (names.route_key, {"n102-11": "N10211", "0300,10": "030010"}, ["-", "ç"]),
        (
            names.poll_instant,
            {"a_20181201_1000.json": utc(2018, 12, 1, 12)},
            ["a.json", "a_20181301_1000.json"],
        ),
        (names.decoded_path, {"a%20b+c%25.json": "a b+c%.json"}, []),
    ],
)
def test_text_parsers(spark, function, good, bad):
    expected = {**good, **dict.fromkeys([*bad, None])}
    assert apply_to_values(spark, function, expected) == expected


@pytest.mark.parametrize(
    ("function", "good", "bad"),
    [
        (
            json_values.as_integer,
            {"12": 12, '"-12"': -12},
            ["1.5", "true", '" 1"', "2147483648"],
        ),
        (
            json_values.as_number,
            {"-23.5": -23.5, "2": 2.0, "1e2": 100.0},
            ['"1.5"', "true", "[1]"],
        ),
        (json_values.as_boolean, {"true": True, "false": False}, ['"true"', "1"]),
        (
            json_values.as_instant,
            {
                '"2024-10-28T15:00:00Z"': after_noon(0),
                '"2024-10-28T12:00:00.5-03:00"': after_noon(0.5),
            },
            ['"2024-10-28T15:00:00"', '"2024-02-30T15:00:00Z"', '"now"', "1730127600"],
        ),
        (
            json_values.as_cell,
            {"true": "True", '"true"': "true", '""': "", "7": "7"},
            [],
        ),
    ],
)
def test_json_value_parsers(spark, function, good, bad):
    expected = {**good, **dict.fromkeys([*bad, "null", None])}
    assert (
        apply_to_values(spark, lambda value: function(F.parse_json(value)), expected)
        == expected
    )


def test_local_time_follows_historical_daylight_saving(spark):
    expected = {
        utc(2018, 12, 1, 12): "20181201_1000",
        utc(2019, 2, 17, 1, 30): "20190216_2330",
        utc(2019, 2, 17, 2, 30): "20190216_2330",
        utc(2024, 10, 6, 5, 30): "20241006_0230",
        utc(2025, 1, 1, 2, 59, 59): "20241231_2359",
    }
    assert apply_to_values(spark, clock.minute_stamp, expected, "timestamp") == expected
    local_times = apply_to_values(spark, clock.wall_time, expected, "timestamp")
    assert {
        instant: f"{local_time:%Y%m%d_%H%M}"
        for instant, local_time in local_times.items()
    } == expected


def test_wait_minutes_crosses_midnight_and_is_null_for_past_times(spark):
    just_before_midnight = F.lit(after_noon(12 * 3600 - 90))
    expected = {
        "23:58": 0,
        "00:07": 9,
        "11:57": 719,
        "11:58": None,
        "23:57": None,
        "--:--": None,
    }
    assert (
        apply_to_values(
            spark, lambda eta: clock.wait_minutes(just_before_midnight, eta), expected
        )
        == expected
    )


def test_distance_handles_antimeridian_and_antipodal_points(spark):
    points = [
        (0.0, 179.5, 0.0, -179.5),
        (23.5, 10.0, -23.5, -170.0),
        (1.0, 1.0, None, 1.0),
    ]
    df = make_df(spark, "a double, b double, c double, d double", points)
    distances = df.select(
        geo.distance_m(geo.Point("a", "b"), geo.Point("c", "d"))
    ).collect()
    assert [row[0] for row in distances] == pytest.approx(
        [111_194.93, 20_015_086.8, None]
    )
