"""Tests for the landing file readers. The corrupt files used here are synthetic."""

import json

import pytest

from chargehouse.operators.screening import (
    REJECTED_RECORD_COL,
    filter_accepted,
    rejected,
)
from chargehouse.sources import json_feeds
from tests.builders import (
    make_date,
    make_df,
    make_datetime,
)
from tests.comparing import assert_rows_equal

COUNTER_ROW = [
    7,
    3,
    " Tunnel <Ost & West> ",
    "BE",
    "A1",
    2600000,
    1200000,
    "in Betrieb",
    "Statistik",
    4,
]


def make_text_files_df(spark, **bodies):
    return make_df(spark, "file_name string, body string", bodies.items())


def make_binary_files_df(spark, **payloads):
    return make_df(spark, "file_name string, payload binary", payloads.items())


def test_polls_are_flattened_in_file_order(spark):
    duplicate_records = [{"EvseID": "E", "EVSEStatus": "Occupied", "Extra": [1]}] * 2
    operators = [
        {
            "OperatorID": "A",
            "OperatorName": "Alpha",
            "EVSEStatusRecord": [*duplicate_records, {"evseid": "x"}],
        },
        {"OperatorID": "B", "EVSEStatusRecord": []},
        {"OperatorID": "C", "EVSEStatusRecord": None},
        {"OperatorID": "D"},
    ]
    files_df = make_text_files_df(
        spark,
        **{"status_20221102-000100_0.json": json.dumps({"EVSEStatuses": operators})}
    )
    status_df = filter_accepted(json_feeds.status_rows(files_df))
    assert_rows_equal(
        status_df.select("stamp", "captured_at", "date").distinct(),
        [("20221102-000100", make_datetime(1441), make_date(2))],
    )
    assert_rows_equal(
        status_df.select("seq", "operator_id", "evse_id"),
        [
            (0, "A", "E"),
            (1, "A", "E"),
            (2, "A", None),
            (3, "B", None),
            (4, "C", None),
            (5, "D", None),
        ],
    )


def test_register_uses_first_facility_power_if_numeric(spark):
    facilities_by_evse = {
        "number": [{"power": 3.7}, {"power": 50}],
        "tiny": [{"power": 1e-7}],
        "text": [{"power": "22.08"}],
        "unit": [{"power": "22 kW"}],
        "exponent": [{"power": "1e3"}],
        "flag": [{"power": True}],
        "later": [{}, {"power": 11}],
        "none": [],
    }
    records = [
        {"EvseID": evse, "ChargingFacilities": facilities}
        for evse, facilities in facilities_by_evse.items()
    ]
    records.append({"EvseID": "placed", "Address": {"PostalCode": 8000}})
    records.append({"EvseID": "padded", "Address": {"PostalCode": " 08000"}})
    files_df = make_text_files_df(
        spark, page=json.dumps({"EVSEData": [{"EVSEDataRecord": records}]})
    )
    register_df = filter_accepted(json_feeds.register_rows(files_df)).select(
        "evse_id", "power_kw", "postal_code"
    )
    assert_rows_equal(
        register_df,
        [
            ("number", 3.7, None),
            ("tiny", 1e-7, None),
            ("text", 22.08, None),
            ("placed", None, "8000"),
            ("padded", None, " 08000"),
            *(
                (evse, None, None)
                for evse in ("unit", "exponent", "flag", "later", "none")
            ),
        ],
    )


def test_locations_are_accepted_without_validation(spark):
    geometries = [{"coordinates": [999, 47.5, 400]}, {"coordinates": [8.5]}, {}, None]
    features = [{"id": "S", "geometry": geometry} for geometry in geometries] + [{}]
    locations_df = json_feeds.location_rows(
        make_text_files_df(spark, page=json.dumps({"features": features}))
    )
    expected = [
        ("S", 999.0, 47.5),
        ("S", 8.5, None),
        *[("S", None, None)] * 2,
        (None, None, None),
    ]
    assert_rows_equal(filter_accepted(locations_df).drop("file_name"), expected)


def test_malformed_element_does_not_affect_other_records(spark):
    # The numbers and strings in place of JSON objects are deliberately malformed input.
    records = [{"EvseID": "A", "Address": 7}, 5, {"EvseID": "B"}]
    files_df = make_text_files_df(
        spark, page=json.dumps({"EVSEData": [{"EVSEDataRecord": records}, "x"]})
    )
    assert_rows_equal(
        filter_accepted(json_feeds.register_rows(files_df)).select("evse_id").dropna(),
        [("A",), ("B",)],
    )
    files_df = make_text_files_df(
        spark, page=json.dumps({"features": [{"id": "S"}, 5, {"id": "T"}]})
    )
    stations_df = filter_accepted(json_feeds.location_rows(files_df)).select(
        "charging_station_id"
    )
    assert_rows_equal(stations_df, [("S",), (None,), ("T",)])
