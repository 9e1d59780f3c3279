import datetime
import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_seconds

from chargehouse.functions import geo, numbers, stamps
from chargehouse.functions.energy import monthly_production_kwh
from chargehouse.functions.lookups import abbreviation_of, region_of
from chargehouse.operators.samples import with_sample_time
from tests.builders import make_df
from tests.comparing import assert_rows_equal

EDGE_CASE_TIMESTAMPS = [
    *(f"{year}0229-000000" for year in (1900, 2000, 2022, 2024)),
    *(
        f"2022{month:02d}{day}-120000"
        for month in range(14)
        for day in ("00", 30, 31, 32)
    ),
    *(
        f"20221101-{time_of_day}"
        for time_of_day in ("235959", "240000", "236000", "235960", "12000", "1200000")
    ),
    *("00010101-000000", "00000101-000000", "99991231-235959", "19691231-235959"),
    *(
        "+0221101-120000",
        " 0221101-120000",
        "20221101-12000 ",
        "20221101--20000",
        "20221101-1200.0",
    ),
    *(
        "20221101T120000",
        "2022110-1120000",
        "20221101-12000\n",
        "２０221101-120000",
        "",
        None,
    ),
]
TIMESTAMP_LIKE_STRINGS = st.from_regex(
    r"[0-2][0-9]{3}[01][0-9][0-3][0-9]-[0-2][0-9 +-]{5}", fullmatch=True
)


def evaluate_expression(spark, data_type, values, expression):
    df = make_df(spark, f"place int, value {data_type}", enumerate(values))
    return [
        row[1] for row in sorted(df.select("place", expression(col("value"))).collect())
    ]


def parse_expected_timestamp(text):
    match = re.fullmatch(
        r"(\d{4})(\d\d)(\d\d)-(\d\d)(\d\d)(\d\d)", text or "", re.ASCII
    )
    try:
        return match and datetime.datetime(
            *map(int, match.groups()), tzinfo=datetime.UTC
        )
    except ValueError:
        return None


@settings(max_examples=4, deadline=None, database=None)
@given(st.lists(TIMESTAMP_LIKE_STRINGS, min_size=40, max_size=40))
def test_timestamp_parsing_matches_python_datetime(spark, generated):
    texts = EDGE_CASE_TIMESTAMPS + generated
    parsed_df = with_sample_time(
        make_df(spark, "stamp string", [(text,) for text in texts])
    )
    valid_timestamps = [
        (text, parse_expected_timestamp(text))
        for text in texts
        if parse_expected_timestamp(text)
    ]
    assert_rows_equal(
        parsed_df.select("stamp", unix_seconds("sampled_at"), "date"),
        [(text, int(dt.timestamp()), dt.date()) for text, dt in valid_timestamps],
    )


def test_timestamps_are_utc_regardless_of_session_time_zone(spark, settings):
    settings({"spark.sql.session.timeZone": "Asia/Kathmandu"})
    parsed_df = with_sample_time(make_df(spark, "stamp string", [("19700101-233000",)]))
    sampled_at = col("sampled_at")
    result_df = parsed_df.select(
        "date",
        stamps.hour_of_day(sampled_at),
        unix_seconds(stamps.hour_start(sampled_at)),
    )
    assert_rows_equal(result_df, [(datetime.date(1970, 1, 1), 23, 23 * 3600)])


def test_integer_parsing_allows_only_digits_sign_and_space_padding(spark):
    cases = {" 7 ": 7, "+07": 7, "-7": -7, "2147483647": 2**31 - 1}
    cases |= dict.fromkeys(
        ["2147483648", "7.0", "1e3", "7\n", "\t7", "- 7", "٧", "", None]
    )

    def parse_int(column):
        return numbers.parse_number(column, numbers.PADDED_INTEGER_PATTERN, "int")

    assert evaluate_expression(spark, "string", cases, parse_int) == list(
        cases.values()
    )


def test_rounding_detects_ties_despite_floating_point_error(spark):
    values = [0.5, 1.5, 2.5, -2.5, 2.5000000001, 3.4999999999, 2.50001, None]
    assert evaluate_expression(spark, "double", values, numbers.whole) == [
        1,
        2,
        3,
        -3,
        3,
        4,
        3,
        None,
    ]
    assert evaluate_expression(spark, "double", values, numbers.whole_even) == [
        0,
        2,
        2,
        -2,
        2,
        4,
        3,
        None,
    ]


def test_non_finite_values_become_null(spark):
    values = [1.5, math.nan, -math.inf, None]
    assert evaluate_expression(spark, "double", values, numbers.finite) == [
        1.5,
        None,
        None,
        None,
    ]
    assert evaluate_expression(spark, "double", values, numbers.without_nan) == [
        1.5,
        None,
        -math.inf,
        None,
    ]


def test_lookups_require_exact_match(spark):
    names = ["Zürich", "Zu\N{COMBINING DIAERESIS}rich", "ZÜRICH", "Bern ", None]
    assert evaluate_expression(spark, "string", names, abbreviation_of) == [
        "ZH",
        None,
        None,
        None,
        None,
    ]
    assert evaluate_expression(spark, "string", ["JU", "FL"], region_of) == [
        "Espace Mitteland",
        None,
    ]


def test_estimates_production_only_for_renewable_plants(spark):
    actual = evaluate_expression(
        spark,
        "int",
        range(1, 9),
        lambda sub_category: monthly_production_kwh(lit(10.0), sub_category),
    )
    assert actual == pytest.approx(
        [1938.24, None, 2103.84, None, None, 723.6, None, 1350.0]
    )


def test_converts_lv95_to_wgs84(spark):
    lv95_points = [(2600000, 1200000), (2700000, 1100000), (2600000, None)]
    wgs84_columns = geo.lv95_to_wgs84(col("east"), col("north"))
    result_df = make_df(spark, "east int, north int", lv95_points).select(
        *wgs84_columns.values()
    )
    assert_rows_equal(
        result_df, [(7.438637, 46.951081), (8.730499, 46.044127), (None, None)]
    )


def test_haversine_handles_antipodes_and_nulls(spark):
    points_df = make_df(
        spark, "lon double, lat double", [(8.0, 47.1), (-172.0, -47.0), (8.0, None)]
    )
    origin = geo.make_point(lit(8.0), lit(47.0))
    destination = geo.make_point(col("lon"), col("lat"))
    result_df = points_df.select(F.round(geo.haversine_km(origin, destination), 2))
    assert_rows_equal(result_df, [(11.12,), (20015.09,), (None,)])
