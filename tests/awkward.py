"""Edge-case input tables. All data, including the corrupted text, is synthetic."""

import json
from datetime import datetime, timedelta
from math import inf, nan
from random import Random

from tests.building import HEADER, csv_text, make_line, make_line_rows, make_record

_TIMES = [
    *["1/20/09 0:00", "01/20/09 00:01", "1/21/09 0:00", "1/31/09 23:59", "2/1/09 0:00"],
    *["3/8/09 1:59", "3/8/09 2:30", "3/8/09 3:00", "11/2/08 1:30", "11/2/08 2:10"],
    *[
        "2/29/08 12:00",
        "1/1/00 0:05",
        " 10/1/08 0:00 ",
        "12/31/08 23:30",
        "1/1/09 0:30",
    ],
    *[
        "2/29/09 12:00",
        "1/5/09 24:00",
        "[1/5/09 8:42",
        "1/5/2009 8:42",
        "1/5/09  8:42",
        "",
        None,
    ],
]
_AMOUNTS = [
    *[
        "5000",
        "5000.00",
        "5000.01",
        "7500.5",
        "2500",
        "2500.01",
        "0",
        "-0.00",
        "-6000",
        "0.5",
    ],
    *[" 007.10 ", "999999999.99", "1,200", "6e3", "NaN", "1.234", "+5", "", None],
]
_CARDS = ["Bluecard"] * 5 + [
    "Redcard",
    "Redcard",
    "redcard",
    "Bluecard ",
    " ",
    "",
    None,
]
_NAMES = [
    *[
        "Ana",
        "Ana",
        "ANA",
        "Ana ",
        "Bo",
        "Cy",
        "Di",
        'Ed "Eddy" Po',
        '"',
        "Po, Ed",
        "c\\o",
        "\\",
    ],
    *["null", "N/A", "Zoé", "Zoé", "Юля", "Flo 🌿", "Ａ", "\tTab", "two\nlines"],
    *["cr\rlf\r\n", " ", "", None],
]
_CITIES = [
    *["Alba"] * 6,
    *[
        "Alba  ",
        "ALBA",
        "Alb",
        "Albar",
        "Elba",
        "Abla",
        "Amsterdam",
        "Amsterdam ",
        "Ría",
        "Ria",
    ],
    *["R🌿a", "X", "Y", "East, Upper", "null", " Alba", "", None],
]
_ACCOUNTS = ["HOT"] * 14 + [f"A{n}" for n in range(22)] + [" A1", "a1", " ", "", None]
_DESCRIPTIONS = [
    *["Cinema", "Restaurant", "Sports", "leasing", "leasing", "Groceries", "Fuel"],
    *["cinema", "Sports ", "Sports bar", " leasing", "car leasing", "", None],
]
_POSITIONS = [
    *[("10.5", "20.5"), ("10.50", "20.500"), ("10.51", "20.51"), ("10.529", "20.5")],
    *[
        ("0.29", "-0.29"),
        ("0.28", "-0.2900001"),
        ("-0.001", "-0.001"),
        ("0", "0"),
        ("-0", "0.0"),
    ],
    *[
        ("0", "5"),
        ("-0.0", "5"),
        ("10", "20"),
        ("12", "22"),
        ("15", "25"),
        ("11", "24"),
    ],
    *[
        ("90", "180"),
        ("89.9", "-45"),
        ("-16.5", "179.99"),
        ("-16.5", "-179.99"),
        ("-90", "-180"),
    ],
    *[
        (" 040.0 ", "-100"),
        ("90.01", "5"),
        ("5", "181"),
        ("NaN", "5"),
        ("1e1", "5"),
        ("5", None),
    ],
]
_MALFORMED_LINES = [
    "",
    "a,b",
    make_line() + ",twelfth",
    make_line().replace(",", ";"),
    '"',
    HEADER.upper(),
]


def build_edge_case_tables() -> dict[str, list]:
    """Generate deterministic rows for every input table."""
    rng = Random(5)
    duplicates = [
        make_record(cuentacorriente="HOT", importe="30", descripcion="leasing")
    ] * 150
    archived = [_random_record(rng) for _ in range(900)] + duplicates
    rng.shuffle(archived)
    streamed = archived[:250] + duplicates + [_random_record(rng) for _ in range(450)]
    return {
        "card_payments": [
            {"payment_id": 7 * n - 50} | row for n, row in enumerate(archived)
        ],
        "payment_lines": _random_lines(rng),
        "payment_messages": _random_messages(rng, streamed),
        "account_holders": _holders(rng),
        "geocode_replies": _make_replies(),
        "country_boxes": _territories(),
        "known_places": _places(),
    }


def _random_record(rng: Random) -> dict:
    clustered_time = (
        f"1/22/09 {rng.randrange(7, 11)}:{rng.randrange(6)}{rng.randrange(2)}"
    )
    latitud, longitud = rng.choice(_POSITIONS)
    return make_record(
        fecha=rng.choice(_TIMES) if rng.random() < 0.5 else clustered_time,
        importe=rng.choice(_AMOUNTS) if rng.random() < 0.6 else str(rng.randrange(900)),
        tarjeta=rng.choice(_CARDS),
        nombre=rng.choice(_NAMES),
        ciudad=rng.choice(_CITIES),
        cuentacorriente=rng.choice(_ACCOUNTS),
        c7=rng.choice([None] * 20 + ['a "long" note, ' * 400]),
        latitud=latitud,
        longitud=longitud,
        descripcion=rng.choice(_DESCRIPTIONS),
    )


def _random_lines(rng: Random) -> list[dict]:
    def generate_lines(count: int) -> list[str]:
        return [csv_text(_random_record(rng)) for _ in range(count)]

    fully_quoted = ",".join(f'"{field}"' for field in make_line().split(","))
    rows = make_line_rows(
        {
            "large.csv": [
                HEADER,
                *generate_lines(200),
                HEADER,
                *_MALFORMED_LINES,
                *generate_lines(200),
                fully_quoted,
            ],
            "LARGE.csv": [HEADER.upper(), HEADER, *generate_lines(30)],
            "no header.csv": [
                make_line(),
                *generate_lines(30),
                make_line(),
                make_line(nombre="Bo"),
                make_line(nombre="Bo"),
            ],
            "only header.csv": [HEADER],
            "only junk.csv": ["", "junk", ""],
        }
    )
    rng.shuffle(rows)
    return rows


def _random_messages(rng: Random, records: list[dict]) -> list[dict]:
    payloads = [*map(csv_text, records), *_MALFORMED_LINES, HEADER, None]
    rng.shuffle(payloads)
    burst_times = [datetime(2009, 1, 22, 9, 30)] * 3
    burst_times += [datetime(2009, 3, 8, 2, 30), datetime(2009, 2, 1)]
    delays = [0, 0, 0.000001, 4.999999, 5, -0.5, 3600]
    return [
        {
            "msg_partition": rng.choice([0, 0, 0, 1, 2]),
            "msg_offset": 3_000_000_000 + 3 * index,
            "received_at": rng.choice(burst_times)
            + timedelta(seconds=rng.choice(delays)),
            "msg_value": payload,
        }
        for index, payload in enumerate(payloads)
    ]


def _holders(rng: Random) -> list[dict]:
    return [
        {
            "holder_id": holder_id,
            "nombre": rng.choice(_NAMES),
            "cuentacorriente": rng.choice([*_ACCOUNTS, "DORMANT", "DORMANT"]),
            "balance": rng.choice([None, 0.0, -12.5, 1000.1]),
            "tarjeta": rng.choice(_CARDS),
            "ciudad": rng.choice(_CITIES),
        }
        for holder_id in rng.sample(range(-5, 500), 60)
    ]


def make_reply(*countries: str | None, status: str = "OK") -> str:
    """Build a JSON geocoder response with one result per country."""
    street = {"name": "Long Way", "types": ["street"]}
    results = [
        {
            "address": "1 Long Way",
            "components": [street, {"name": name, "types": ["country"]}],
        }
        for name in countries
    ]
    return json.dumps({"status": status, "results": results})


def _make_replies() -> list[tuple]:
    early = datetime(2009, 3, 8, 2, 30)
    late = datetime(2009, 3, 8, 3, 10)
    return [
        *[(10.5, 20.5, early, make_reply("Old")), (10.5, 20.5, late, make_reply("New"))]
        * 2,
        (10.5, 20.5, late, make_reply("Newer")),
        (10.0, 20.0, early, make_reply(None, " Second", "Third")),
        (10.0, 20.0, late, make_reply("Cut")[:-2]),
        (12.0, 22.0, late, make_reply("Refused", status="OVER_LIMIT")),
        (15.0, 25.0, late, None),
        (15.0, 25.0, late, "<html>"),
        (11.0, 24.0, late, make_reply()),
        (-0.0, 5.0, late, make_reply("")),
        (nan, inf, late, make_reply("Nowhere")),
    ]


def make_ring(*vertices: tuple[float | None, float]) -> list[dict]:
    """Build a polygon ring from (lat, lon) vertices."""
    return [{"lat": lat, "lon": lon} for lat, lon in vertices]


def _territories() -> list[tuple]:
    return [
        (
            9,
            "Triangle",
            10,
            15,
            20,
            25,
            make_ring((10, 20), (15, 25), (15, 20), (10, 20)),
        ),
        (4, "Twin", 10, 15, 20, 25, make_ring((10, 20), (10, 25))),
        (5, "Bowtie", 5, 20, 15, 30, make_ring((5, 15), (20, 30), (5, 30), (20, 15))),
        (
            6,
            "Enclave ",
            10.5,
            10.52,
            20.5,
            20.52,
            make_ring((10.5, 20.5), (None, 20.6), (11, 21)),
        ),
        (7, "Point", 0, 0, 5, 5, make_ring((0, 5), (0, 5), (0, 5))),
        (
            8,
            "North",
            80,
            1e12,
            -1e12,
            1e12,
            make_ring((80, -180), (80, 180), (90, 180), (90, -180)),
        ),
        (1, "Inverted", 15, 10, 25, 20, None),
        (
            2,
            "Unbounded",
            -inf,
            inf,
            -180,
            180,
            make_ring((-90, -180), (90, 0), (-90, 180)),
        ),
        (3, "Unknown", -90, nan, -180, 180, []),
        (
            10,
            "Dateline",
            -17,
            -16,
            179,
            180,
            make_ring((-17, 179), (-16, 179), (nan, 180)),
        ),
    ]


def _places() -> list[tuple]:
    return [
        (8, 10.5, 20.5, "Alba", "Triangle"),
        (3, 10.5, 20.5, "Alba too", None),
        (4, 10.52, 20.5, None, "N/A"),
        (6, 0.0, 4.75, "West", "Point"),
        (5, 0.0, 5.25, "East", "Point"),
        (9, -16.5, -179.9, "Over the line", "Dateline"),
        (10, 89.8, 135.0, "Over the pole", "North"),
        (11, 12.46, 22.0, "Just too far", "Bowtie"),
        (12, 15.44, 25.0, "Just in reach", "Bowtie"),
        (1, None, 20.5, "Lost", None),
        (2, nan, 20.5, "Lost", None),
        (0, 10.5, 380.5, "Off the globe", None),
    ]
