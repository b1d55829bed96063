from datetime import UTC, date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from hoopline.functions import dates, nested, numbers
from hoopline.session import create_small_dataframe


@pytest.fixture
def applied(spark):
    def apply(function, inputs, sql_type="string"):
        df = create_small_dataframe(
            spark, [(value,) for value in inputs], f"value {sql_type}"
        )
        return [row[0] for row in df.select(function(F.col("value"))).collect()]

    return apply


TEXT_CASES = {
    numbers.readable_minutes: {
        "34:21": 34.35,
        "34.000000:21": 34.35,
        " 34 ": 34,
        "7:90": 8.5,
    }
    | dict.fromkeys(
        [None, "", "DNP", "nan", "34:", "1:02:03", "-3", "1e2", "34\n", "٣"]
    ),
    numbers.parsed_minutes: {"240:00": 240, "DNP": 0, None: 0},
    numbers.real_number: {"12.5": 12.5, "-1e2": -100, " .5": 0.5}
    | dict.fromkeys(["nan", "Infinity", "1d", "0x1p3", "-", "n/a", "", None]),
    numbers.plain_number: {" 215.5": 215.5, "215d": None, "215 lbs": None, "-1": None},
    numbers.calendar_year: {
        " 2003 ": 2003,
        "7": 7,
        "20030": None,
        "+7": None,
        "": None,
    },
    numbers.height_inches: {"6-9": 81, " 6-11 ": 83, "2.06 m": None, "6-": None},
    dates.leading_date: {
        "2026-03-05": date(2026, 3, 5),
        "2024-02-29T19:00": date(2024, 2, 29),
    }
    | dict.fromkeys(["2026-02-30", "2026-3-5", " 2026-03-05", "TBD", "", None]),
    dates.season_year: {
        "2003-04": 2003,
        "22003": 2200,
        "03-04": None,
        "n/a": None,
        None: None,
    },
}


@pytest.mark.parametrize("function", TEXT_CASES, ids=lambda function: function.__name__)
def test_string_parsing(applied, function):
    assert applied(function, TEXT_CASES[function]) == list(
        TEXT_CASES[function].values()
    )


def test_season_year_accepts_custom_pattern(applied):
    assert applied(lambda text: dates.season_year(text, "([0-9]{4})$"), ["22003"]) == [
        2003
    ]


def test_season_label_wraps_at_the_century(applied):
    labels = applied(dates.season_label, [1999, 2008, 2200], "int")
    assert labels == ["1999-00", "2008-09", "2200-01"]


def test_two_decimals_matches_numpy_on_rounding_ties(applied):
    values = np.arange(2000) * 0.005
    assert (
        applied(numbers.two_decimals, values, "double") == np.round(values, 2).tolist()
    )


def test_timestamp_functions_use_utc_regardless_of_session_time_zone(applied):
    timestamps = [datetime(2026, 3, 5, 23, 59, 58, 999_999, tzinfo=UTC)]
    assert applied(dates.utc_date, timestamps, "timestamp") == [date(2026, 3, 5)]
    assert applied(dates.utc_text, timestamps, "timestamp") == ["2026-03-05 23:59:58"]
    hour = applied(
        lambda value: dates.utc_text(dates.truncate_to_utc_hour(value)),
        timestamps,
        "timestamp",
    )
    assert hour == ["2026-03-05 23:00:00"]


def test_is_within_days_includes_start_and_excludes_end(applied):
    days = [date(2026, 3, day) for day in (19, 20, 29, 30)]
    in_range = applied(lambda day: dates.is_within_days(day, days[1], 10), days, "date")
    assert in_range == [False, True, True, False]


def test_deduplicate_by_id_drops_duplicates_and_null_ids(applied):
    records = [(2, "a"), (None, "b"), None, (1, "c"), (2, "d")]
    sql_type = "array<struct<id: int, name: string>>"
    deduplicated = applied(
        lambda value: nested.deduplicate_by_id(value, "id"),
        [records, [], None],
        sql_type,
    )
    assert deduplicated == [[(2, "a"), (1, "c")], [], None]


def test_flatten_columns_expands_nested_structs(spark):
    df = spark.sql(
        "SELECT 1 AS id, struct(2 AS `a.b`, struct(3 AS made) AS paint) AS stats"
    )
    flat_row = df.select(*nested.flatten_columns(df.schema)).first().asDict()
    assert flat_row == {"id": 1, "stats_a.b": 2, "stats_paint_made": 3}
