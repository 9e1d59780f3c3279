"""Test data for a small lake and landing zone with a high share of edge-case and invalid rows.

All data is synthetic, including the deliberately corrupted files.
"""

import json
import math
import random
from collections.abc import Iterator

from chargehouse import codes
from chargehouse.warehouse.occupancy import EXCLUDED_EVSES
from tests.builders import make_status_file, make_timestamp_str

EVSE_IDS = [
    *(f"E{n}" for n in range(36)),
    "e1",
    "E1 ",
    "",
    "É",
    "～",
    "🔌",
    *EXCLUDED_EVSES,
]
STATION_IDS = [*(f"S{n}" for n in range(22)), "s1", ""]
STATUSES = ["Occupied"] * 6 + ["Available"] * 3 + ["OutOfService"] * 2
EDGE_CASE_STATUSES = ["occupied", "Occupied ", "", None, 'a,"b"\n\\c']
INVALID_TIMESTAMPS = [
    None,
    "",
    "20221131-101500",
    "20221105-240000",
    "2022-11-05 10:00",
    " 0221105-100000",
]
POSTAL_CODE_STRINGS = ["1000", "2000", "3000", "4000", "8000"] * 3 + [
    " 8000 ",
    "08000",
    "9490",
    "7777",
]
INVALID_POSTAL_CODE_STRINGS = [
    "CH-8000",
    "8000.0",
    "+8000",
    "8000\n",
    "٨٠٠٠",
    "99999999999",
    "",
    None,
]
POWER_KW_VALUES = [3.7, 11.0, 22.0, 30.0, 50.0, 150.0] * 3 + [
    0.0,
    -7.9,
    22000.0,
    3e9,
    math.nan,
    math.inf,
]
ZIP_CODES = [
    (1000, "VD"),
    (2000, "NE"),
    (2000, "BE"),
    (3000, "BE"),
    (4000, "xx"),
    (8000, "ZH"),
]
EDGE_CASE_ZIP_CODES = [
    (8000, "ZH"),
    (9490, "FL"),
    (None, "ZH"),
    (7777, None),
    (6500, "TI"),
]


class _RandomDataGenerator(random.Random):
    def mostly(self, typical, *edge_cases):
        """Return `typical` with 90% probability, otherwise one of `edge_cases` or None."""
        return typical if self.random() < 0.9 else self.choice([*edge_cases, None])

    def with_repeats(self, rows: list[tuple]) -> list[tuple]:
        """Add exact duplicates and rows with a conflicting key (first column), in random order."""
        duplicates = self.sample(rows, len(rows) // 5)
        conflicts = [
            (row[0], *self.choice(rows)[1:])
            for row in self.sample(rows, len(rows) // 8)
        ]
        return self.sample(
            rows + duplicates + conflicts, len(rows + duplicates + conflicts)
        )

    def status(self) -> str | None:
        return self.mostly(self.choice(STATUSES), *EDGE_CASE_STATUSES)

    def poll_stamp(self) -> str:
        """Return a random timestamp on a half-hour grid around one of 17 midnights.

        The coarse grid makes ties and gaps exactly at the threshold common.
        """
        return make_timestamp_str(
            self.randrange(1, 18) * 1440 + self.randrange(-4, 16) * 30
        )


def _generate_status_log(rng: _RandomDataGenerator) -> Iterator[tuple]:
    timestamps = sorted(rng.poll_stamp() for _ in range(4000))
    for index, timestamp in enumerate(timestamps):
        evse_id = rng.choice(["E0", rng.choice(EVSE_IDS[2:]), rng.choice(EVSE_IDS[2:])])
        out_of_order_or_invalid = rng.choice(
            [rng.poll_stamp(), rng.choice(INVALID_TIMESTAMPS)]
        )
        yield (
            index * 7 - 100,
            rng.mostly(f"OP{len(evse_id)}", ""),
            rng.mostly("Operator"),
            rng.mostly(evse_id, "unregistered"),
            rng.status(),
            rng.mostly(timestamp, out_of_order_or_invalid),
        )


def _generate_evse_register(rng: _RandomDataGenerator) -> Iterator[tuple]:
    yield "E0", "S0", "OP", "Operator", "Town", "8000", "Street", 11.0
    for evse_id in [*EVSE_IDS[1:], None]:
        yield (
            evse_id,
            rng.mostly(rng.choice(STATION_IDS)),
            rng.mostly("OP", "op"),
            rng.mostly("Operator", "Operator "),
            rng.mostly("Zürich", ""),
            rng.mostly(rng.choice(POSTAL_CODE_STRINGS), *INVALID_POSTAL_CODE_STRINGS),
            rng.mostly("Street", 'The "long";\nway'),
            rng.mostly(rng.choice(POWER_KW_VALUES)),
        )


def _generate_locations(rng: _RandomDataGenerator) -> Iterator[tuple]:
    for station_id in [*STATION_IDS[:-3], "unused", "", None]:
        max_offset = rng.choice([0, 0.001, 0.15])
        coordinates = (
            7.44 + rng.uniform(0, max_offset),
            46.95 + rng.uniform(0, max_offset),
        )
        edge_cases = [
            (0.0, 0.0),
            coordinates[::-1],
            (180.0, -90.0),
            (181.0, 47.0),
            (math.nan, 47.0),
        ]
        yield station_id, *(rng.mostly(coordinates, *edge_cases) or (7.44, None))


def _generate_cars(rng: _RandomDataGenerator) -> Iterator[tuple]:
    canton_names = [
        "Zürich",
        "Vaud",
        "Neuchâtel",
        "Ticino",
        "Switzerland",
        "Confederation",
    ]
    for index in range(60):
        canton = rng.mostly(
            rng.choice(canton_names), "VAUD", "Vaud ", "Zu\N{COMBINING DIAERESIS}rich"
        )
        count = rng.mostly(rng.randrange(500), 2**31 - 1)
        yield index * 2, canton, rng.mostly("Cars"), "2020", rng.mostly(
            "Electric"
        ), count


def _counters(rng: _RandomDataGenerator) -> Iterator[tuple]:
    for counter_id in [*range(40), 546, None]:
        yield (
            counter_id,
            rng.mostly(3),
            rng.mostly(f"Counter {rng.randrange(30)}", ""),
            rng.mostly("BE", "be"),
            rng.mostly(rng.choice(["A1", "A2", "H10"]), "a1", "A 2"),
            rng.mostly(2_600_000 + 2000 * rng.randrange(10)),
            rng.mostly(1_200_000 + 2000 * rng.randrange(10), 0),
            rng.mostly("in Betrieb", "ausser Betrieb"),
            rng.mostly("Statistik", "nur Online", "nur online"),
            rng.mostly(rng.choice([2, 4, 10])),
        )


def _generate_traffic(rng: _RandomDataGenerator) -> Iterator[tuple]:
    for index in rng.sample(range(1000), 120):
        counter_id = rng.mostly(rng.randrange(44), 546, 720)
        monthly_values = [rng.mostly(100) if month < 2 else 100 for month in range(12)]
        annual_average = rng.mostly(rng.randrange(1, 6) * 1000, 0, 2**31 - 1)
        yield index, counter_id, "Counter", "", "A1", "all days", *monthly_values, annual_average, None


def _generate_plants(rng: _RandomDataGenerator) -> Iterator[tuple]:
    for plant_id in range(80):
        yield (
            rng.mostly(plant_id),
            rng.mostly(rng.choice([1000, 2000, 8000, 5082, 9490])),
            rng.mostly("Village", ""),
            rng.mostly(rng.choice(["VD", "BE", "ZH", "TI", "FL"]), "zh", "None"),
            rng.mostly(rng.choice([999, 1920, 1921, 2020])),
            rng.mostly(rng.choice(list(codes.MAIN_CATEGORIES.values()))),
            rng.mostly(rng.choice(list(codes.SUB_CATEGORY_CODES.values())), "waste"),
            rng.mostly(1.5, math.nan),
            rng.mostly(rng.randrange(4000) / 4, math.nan, -0.0),
        )


def _generate_status_files(rng: _RandomDataGenerator) -> Iterator[tuple]:
    for page in range(24):
        timestamp = rng.choice(
            [rng.poll_stamp(), make_timestamp_str(20 * 1440 + rng.randrange(-2, 2))]
        )
        records = [
            (rng.choice(EVSE_IDS[:8]), rng.status()) for _ in range(rng.randrange(16))
        ]
        file_name, landed_at, body = make_status_file(
            rng.mostly(timestamp, "latest"), *records, page=page, landed=-page
        )
        yield file_name, landed_at, rng.mostly(
            body, body[:-1], body + "}", '{"error": "busy"}'
        ) or ""


def _generate_register_files(rng: _RandomDataGenerator) -> Iterator[tuple]:
    records = [
        {
            "EvseID": evse_id,
            "ChargingStationId": station_id,
            "Address": {
                "City": city,
                "PostalCode": rng.mostly(postal_code, 3000),
                "Street": street,
            },
            "ChargingFacilities": rng.mostly(
                [{"power": rng.choice([11, "3.7", "22 kW"])}], []
            ),
        }
        for evse_id, station_id, _, _, city, postal_code, street, _ in _generate_evse_register(
            rng
        )
    ]
    operators = [
        {"OperatorID": "OP", "EVSEDataRecord": records},
        {"OperatorID": "idle"},
    ]
    features = [
        {
            "id": station_id,
            "geometry": rng.mostly({"coordinates": [7.5, 47]}, {"coordinates": [8]}),
        }
        for station_id in STATION_IDS
    ]
    documents = {"evse": {"EVSEData": operators}, "locations": {"features": features}}
    for dataset, document in documents.items():
        yield f"{dataset}.json", dataset, json.dumps(document, indent=1)
        yield f"{dataset}_cut.json", dataset, json.dumps(document)[:-2]
    yield "misfiled.json", "postal", "{}"


def _generate_csv_files(rng: _RandomDataGenerator) -> Iterator[tuple]:
    def render_csv(header: str, rows: list[tuple]) -> str:
        lines = [
            ";".join("" if value is None else str(value) for value in row)
            for row in rows
        ]
        noisy_lines = [
            rng.mostly(line, f"{line};", line.rpartition(";")[0]) or ""
            for line in lines
        ]
        return rng.choice(["", "\N{BYTE ORDER MARK}"]) + rng.choice(
            ["\n", "\r\n"]
        ).join([header, *noisy_lines])

    localities = [
        ('"A;""B"""', postal_code, canton)
        for postal_code, canton in ZIP_CODES + EDGE_CASE_ZIP_CODES
    ]
    car_header = "Canton;Vehicle group / type;Year of first registration;Fuel;2021"
    for page in range(2):
        yield f"postal_{page}.csv", "postal", render_csv(
            "ortsname;postleitzahl;kanton", localities
        )
        yield f"cars_{page}.csv", "cars", render_csv(
            car_header, [row[1:] for row in _generate_cars(rng)]
        )
        traffic_rows = [row[1 : 19 + page] for row in _generate_traffic(rng)]
        yield f"traffic_{page}.csv", "traffic", render_csv(
            ";".join("c" * (18 + page)), traffic_rows
        )
    yield "empty.csv", "cars", ""
