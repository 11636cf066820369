"""Small versions of all input tables with edge-case values and key skew: one hot key has a third of the rows.

All data here is synthetic, including the malformed JSON.
"""

import json
import math
from datetime import date, timedelta
from decimal import Decimal
from random import Random

from chargelake.schemas import SITE_DOCUMENT_SCHEMA
from tests.support import brute_force
from tests.support.rows import (
    START_TIME,
    make_box_ring,
    make_polygon,
    make_response,
    ring,
)

STATUSES = [
    "Operational",
    "Operational",
    "Planned For Future Date",
    "Out Of Service",
    "operational",
    "",
    None,
]
OPERATORS = [
    "Café Volt",
    "Café Volt",
    "CAFÉ  VOLT, Inc.",
    " café volt ",
    "Amp",
    "amp llc",
    "Ltd",
    "-",
    "",
    None,
]
CURRENT_TYPES = ["AC (Single-Phase)", "AC (Three-Phase)", "DC", "dc", "", None]
PLUGS = ["Type 1", "Type 2", "type 2", "Combo", "", None]
COUNTRIES = ["US", "US", "US", "us", "CA", "a/b=c", "", None]
PLACE_NAMES = ["Northdell", "northdell ", "NLL", "Éstow", "充电", "🔌", "￮", "", None]
STREETS = [
    "1 Elm St",
    "1 ELM STREET",
    " 1 elm st. ",
    "2 Öak Rd",
    '3 "Ash"\nLane 🔌',
    "",
    None,
]
DATES = [
    "2025-02-10T00:00:00Z",
    "2024-02-29",
    "2023-02-29T00:00:00Z",
    "1970-01-01x",
    "2025-1-5",
    "soon",
    "",
    None,
]
TIMES = [
    "2024-01-31T02:05:09Z",
    "1969-12-31T23:59:59Z",
    "2024-02-30T10:00:00Z",
    "2024-03-10 09:30:00",
    "junk",
    None,
]
POINT_COUNTS = [None, -2, 0, 1, 1, 2, 3]
KILOWATTS = [
    None,
    -1.0,
    0.0,
    7.0,
    7.004,
    7.005,
    22.0,
    50.0,
    50.01,
    99999.994,
    99999.995,
    1e30,
]
VOLTAGES = [None, 0, -230, 230, 400, 2**31 - 1, 2**31, -(2**31) - 1]
TOWNS = [
    (35.0, -105.0),
    (36.2, -102.0),
    (39.0, -99.0),
    (44.0, -92.0),
    (-16.5, 179.9999),
]
EDGE_CASE_POINTS = [
    *(
        (None, None),
        (35.0, None),
        (0.0, 0.0),
        (-0.0, 12.0),
        (0.0, 12.0),
        (-105.0, 35.0),
        (35.0, 105.0),
        (91.0, 0.0),
    ),
    *(
        (40.0, -100.0),
        (30.0, -110.0),
        (50.0, -95.0),
        (42.5, -107.5),
        (90.0, 10.0),
        (89.9999, -170.0),
        (-16.5, -180.0),
    ),
]
NON_FINITE_POINTS = [(math.nan, -100.0), (35.0, -math.inf), (math.inf, math.nan)]

POLYGONS = [
    make_polygon(
        1,
        "West",
        make_box_ring(-110, 30, -100, 50),
        make_box_ring(-108, 42, -107, 43),
        offset=-420,
    ),
    make_polygon(
        2,
        "East",
        ring((-100, 30), (-90, 30), (None, 40), (-90, 50), (-100, 50)),
        None,
        offset=-360,
    ),
    make_polygon(
        3, "Claimed", ring((-106.3, 33.1), (-101.2, 34.4), (-104.6, 37.9)), offset=345
    ),
    make_polygon(4, "Claimed", make_box_ring(-105.5, 34.5, -104.5, 35.5), offset=0),
    make_polygon(5, "Nowhere"),
    make_polygon(6, "Line", ring((-99, 31), (-99, 49)), []),
]

BAD_LINES = [
    *(
        "",
        "  \t",
        "junk",
        "null",
        "17",
        '"text"',
        "[]",
        '[{"ID":1}]',
        "{}",
        '{"ID":null}',
        '{"ID":1',
        "{'ID':1}",
    ),
    *(
        '{"ID":1} junk',
        '{"ID":1}{"ID":2}',
        '{"ID":1},{"ID":2}',
        '{"ID":"1"}',
        '{"ID":1.5}',
        '{"ID":true}',
    ),
    *(
        '{"ID":9223372036854775808}',
        '{"ID":1,"NumberOfPoints":""}',
        '{"ID":1,"StatusType":"Operational"}',
    ),
    *(
        '{"ID":1,"Connections":{"ID":2}}',
        '{"ID":1,"Connections":[7]}',
        '{"ID":1,"AddressInfo":[]}',
    ),
    *(
        '{"ID":1,"Connections":[{"PowerKW":"NaN"}]}',
        '{"ID":1,"Connections":[{"PowerKW":NaN}]}',
    ),
    *(
        '{"ID":1,"UserComments":[{"Tags":"fast"}]}',
        '{"ID":1,"Connections":[{"ID":1},{"Amps":"16"}]}',
    ),
]
EDGE_CASE_LINES = [
    ' {"ID":-5,"UUID":17,"AddressInfo":{"Postcode":12345,"Latitude":35,"Town":{"a":[1,true]}}}\r',
    '{"ID":900,\n"Extra":{"Depth":[{"n":1},{"n":2.5},null]},"Mixed":1,"Never":null,"Hollow":[null,null]}',
    '{"ID":901,"Mixed":{"a":1},"Flag":true,"a.b":"dotted","Grid":[[1,2],[]],"Big":123456789012345678901}',
    '{"ID":902,"Mixed":["x"],"Flag":"yes","Connections":[{"ID":3,"Quantity":2}],"UserComments":[{"Tags":[1,null]}]}',
]
FILES = [
    *["big.json"] * 4,
    *(
        "a/b c/d+e%20.json",
        "_meta/.é:1.json",
        "x=1/[a]*.json",
        "old.json/in.json",
        "a/part.json.tmp",
        "a/UP.JSON",
    ),
]


class EdgeCaseRowGenerator:
    """Generate reproducible random rows from a fixed seed."""

    def __init__(self):
        self.random = Random(7)
        self.pick = self.random.choice

    def key(self, max_key: int) -> int:
        """Return a skewed key from 1 to `max_key`; about a third of the keys are 1."""
        return 1 if self.random.random() < 1 / 3 else self.random.randint(1, max_key)

    def moment(self):
        return START_TIME + timedelta(
            days=self.pick([0, 30, 58, 59, 90, 150]),
            minutes=self.pick([0, 30, 45, 76, 1439]),
        )

    def point(self, finite: bool = True) -> tuple[float | None, float | None]:
        if self.random.random() < 0.15:
            return self.pick(
                EDGE_CASE_POINTS if finite else EDGE_CASE_POINTS + NON_FINITE_POINTS
            )
        jitter = self.pick([0, 0.0004, 0.0004, 0.006, 0.006, 0.5, 1.5])
        latitude, longitude = (
            degrees + self.random.uniform(-jitter, jitter)
            for degrees in self.pick(TOWNS)
        )
        return round(latitude, 6), round((longitude + 180) % 360 - 180, 6)

    def maybe(self, value):
        return None if self.random.random() < 0.1 else value

    def some(self, factory) -> list | None:
        return self.maybe(
            [self.maybe(factory()) for _ in range(self.pick([0, 1, 1, 2, 3]))]
        )

    def titled(self, titles: list) -> dict | None:
        return self.maybe({"Title": self.pick(titles)})

    def document(self, finite: bool = True) -> dict:
        pick, site_id = self.pick, self.key(25)
        latitude, longitude = self.point(finite)
        address = {
            "ID": pick([None, site_id, site_id, 3]),
            "AddressLine1": pick(STREETS),
            "AddressLine2": pick([None, "", "Gate 2"]),
            "Town": pick(PLACE_NAMES),
            "StateOrProvince": pick(PLACE_NAMES),
            "Latitude": latitude,
            "Longitude": longitude,
            "Country": self.maybe({"ISOCode": pick(COUNTRIES)}),
        }

        def make_connection() -> dict:
            return {
                "ID": self.maybe(self.key(12)),
                "Voltage": pick(VOLTAGES),
                "Amps": pick([None, 16, 16, 2**40]),
                "PowerKW": pick(
                    KILOWATTS if finite else [*KILOWATTS, math.nan, -math.inf]
                ),
                "ConnectionType": self.titled(PLUGS),
                "CurrentType": self.titled(CURRENT_TYPES),
            }

        def make_comment() -> dict:
            tags = self.some(lambda: pick(PLACE_NAMES))
            return {
                "ID": pick([None, 1, 2, 3]),
                "Rating": pick([None, 1, 5]),
                "DateCreated": pick(TIMES),
                "Tags": tags,
            }

        return {
            "ID": site_id,
            "UUID": pick(
                [f"site-{site_id}", f"site-{site_id}", f"new-{site_id}", "", None]
            ),
            "NumberOfPoints": pick(POINT_COUNTS),
            "DatePlanned": pick(DATES),
            "GeneralComments": pick([None, 'line\r\n"two" \\   \x01 🔌']),
            "StatusType": self.titled(STATUSES),
            "OperatorInfo": self.titled(OPERATORS[:2]),
            "AddressInfo": self.maybe(address),
            "Connections": self.some(make_connection),
            "UserComments": self.some(make_comment),
        }

    def responses(self) -> list[dict]:
        payloads = [
            [self.document() for _ in range(size)] for size in (0, 1, 3, 5, 8, 20)
        ]
        edge_case_body = f"[{','.join([*EDGE_CASE_LINES, '{}', '''{"ID":"7","UUID":"u","Connections":{"ID":1}}'''])}]"
        element_type_cases = [
            "[null]",
            '["{}"]',
            r'[{}, "\u007B}"]',
            '[{"ID":3,"UUID":"{3}"}]',
            "[{}, null]",
            "[{}, [{}]]",
        ]
        bodies = [
            *payloads,
            payloads[2],
            json.dumps(payloads[3], indent=2),
            edge_case_body,
            None,
            *element_type_cases,
            *BAD_LINES,
        ]
        run_times = [
            START_TIME,
            START_TIME + timedelta(days=7, seconds=7509, microseconds=1),
        ]
        ok_responses = [
            make_response(response_id, body, run_at=run_times[response_id % 2])
            for response_id, body in enumerate(bodies)
        ]
        return [
            *ok_responses,
            make_response(-1, payloads[1], status=500),
            make_response(-2, None, status=None, run_at=self.moment()),
        ]

    def lines(self) -> list[dict]:
        documents = [json.dumps(self.document(), ensure_ascii=False) for _ in range(60)]
        texts = [*documents, *documents[:1] * 20, *BAD_LINES, *EDGE_CASE_LINES]
        files = {path: (self.moment(), []) for path in FILES}
        for index, text in enumerate(texts):
            files[self.pick(FILES if index < len(documents) else FILES[:-2])][1].append(
                text
            )
        return [
            {
                "file_path": path,
                "line_no": index,
                "landed_at": landed_at,
                "line_text": text,
            }
            for path, (landed_at, file_lines) in files.items()
            for index, text in enumerate(file_lines, 1)
        ]

    def feed(self) -> list[dict]:
        documents = [
            brute_force.cast_json_value(
                self.document(finite=False), SITE_DOCUMENT_SCHEMA
            )
            for _ in range(100)
        ]
        delays = [
            timedelta(0),
            timedelta(hours=48),
            timedelta(hours=48, microseconds=1),
            timedelta(days=120),
        ]
        rows = []
        for delivery_id in range(200):
            fetched_at = self.moment()
            timestamps = {
                "fetched_at": fetched_at,
                "received_at": fetched_at + self.pick(delays),
            }
            rows.append(
                {"delivery_id": delivery_id, **timestamps, **self.pick(documents)}
            )
        return [*rows, *rows[:20], *rows[:1] * 100]

    def bronze(self) -> list[dict]:
        rows = brute_force.bronze_rows(
            [
                brute_force.cast_json_value(self.document(), SITE_DOCUMENT_SCHEMA)
                for _ in range(70)
            ]
        )
        for row in rows[::9]:
            row["addressinfo_latitude"], row["addressinfo_longitude"] = self.pick(
                NON_FINITE_POINTS
            )
            row["connections_powerkw"] = self.pick([math.nan, math.inf, -0.0])
            row["created_timestamp"] = self.pick(
                ["2025-01-01T05:30:00+05:30", "2025-01-01", *TIMES[:-1]]
            )
        self.random.shuffle(rows)
        return rows

    def stamps(self, row_number: int) -> dict:
        timestamp = START_TIME - timedelta(hours=row_number)
        return {
            "source": "REGISTRY_API",
            "created": timestamp,
            "modified": timestamp,
            "processed": timestamp,
        }

    def location(self, row_number: int) -> dict:
        latitude, longitude = self.point(finite=False)
        name = self.pick(STREETS)
        return self.stamps(row_number) | {
            "location_id": row_number if row_number % 50 else 10**12 + row_number,
            "source_location_id": self.maybe(f"site-{self.key(400)}"),
            "location_type": "PUBLIC",
            "name": name,
            "address": name and f"{name} Gate 2",
            "country_code": self.pick(COUNTRIES),
            "city": self.pick(PLACE_NAMES),
            "county": self.pick(PLACE_NAMES),
            "latitude": latitude,
            "longitude": longitude,
            "status": "ACTIVE",
            "operator": self.pick(OPERATORS),
            "commissioned": self.maybe(
                date(
                    self.pick([1969, 2022, 2023, 2024, 2030]), self.pick([1, 3, 12]), 31
                )
            ),
            "decommissioned": self.pick([None, None, None, date(2020, 1, 1)]),
        }

    def evse(self, row_number: int) -> dict:
        ids = {
            "evse_id": row_number,
            "location_id": self.key(420),
            "source_evse_id": f"point-{self.key(4)}",
        }
        return (
            self.stamps(row_number)
            | ids
            | {"decommissioned": self.pick([None, None, date(2021, 1, 1)])}
        )

    def connector(self, row_number: int) -> dict:
        power_kw = self.pick(
            [None, "-1", "0", "7", "7.01", "22", "50", "50.01", "99999.99"]
        )
        return self.stamps(row_number) | {
            "connector_id": self.maybe(self.key(200)),
            "evse_id": self.key(520),
            "source_connector_id": f"plug-{row_number}",
            "connector_type": self.pick(PLUGS),
            "power_type": self.pick(CURRENT_TYPES),
            "voltage": self.pick(VOLTAGES[:6]),
            "amperage": self.pick([None, 0, 16, 2**31 - 1]),
            "power_kw": power_kw and Decimal(power_kw),
        }


def generate_edge_case_tables() -> dict[str, list[dict]]:
    generator = EdgeCaseRowGenerator()
    return {
        "api_responses": generator.responses(),
        "landed_lines": generator.lines(),
        "poi_feed": generator.feed(),
        "bronze_poi": generator.bronze(),
        "charger_location": [
            generator.location(row_number) for row_number in range(1, 400)
        ],
        "charger_evse": [generator.evse(row_number) for row_number in range(1, 500)],
        "charger_connector": [
            generator.connector(row_number) for row_number in range(1, 900)
        ],
        "tz_polygons": POLYGONS,
    }
