"""Small edge-case tables for tests. All data, including the corrupted text, is synthetic."""

import json
import math
import random
from datetime import date, datetime

from tallyhouse.sources.schemas import CARD_SCORE_COLUMNS, SECTOR_COLUMNS

NAN, INF = math.nan, math.inf
MAX_INT, MAX_LONG = 2**31 - 1, 2**63 - 1


def card(
    title=None, location=None, price=None, area=None, rooms=None, interior=None
) -> str:
    """Render a rental listing card in the site's HTML, omitting fields that are ``None``."""
    fields = [
        ("a", "listing-search-item__link--title", title),
        ("div", "listing-search-item__sub-title", location),
        ("div", "listing-search-item__price", price),
        ("li", "illustrated-features__item--surface-area", area),
        ("li", "illustrated-features__item--number-of-rooms", rooms),
        ("li", "illustrated-features__item--interior", interior),
    ]
    inner_html = "".join(
        f'<{tag} class="x {css}">{text}</{tag}>'
        for tag, css, text in fields
        if text is not None
    )
    return f'<section class="x listing-search-item--for-rent">{inner_html}</section>'


def reply(*locations: dict) -> str:
    """Build a geocoder JSON response with one candidate per location."""
    return json.dumps([{"geometry": {"location": location}} for location in locations])


def _january_date(day: int) -> date:
    return date(2021, 1, day)


def _make_supply_row(
    home: str, sector: str, country: str, *values: float | None
) -> dict:
    labels = {
        "home": home,
        "sector_code": sector,
        "sector_name": None,
        "country": country,
    }
    return labels | dict(zip(SECTOR_COLUMNS, values)) | {"s20": values[0]}


def _make_transactions() -> list[dict]:
    rng = random.Random(1)
    rows = [
        {"transaction_id": i, "elapsed_s": float(i), "is_fraud": i % 3}
        | {"amount": rng.choice([0.0, 2.5, 1e9])}
        | {name: round(rng.gauss(0, 2), 1) for name in CARD_SCORE_COLUMNS}
        | {"v1": 7.25, "v2": None, "v3": 1.0 if i == 0 else NAN}
        for i in range(41)
    ]
    rows[1] |= {"v14": NAN, "amount": INF}
    rows[3] |= {"v14": -INF, "amount": -0.0}
    rows[4] |= {"v14": -2.0}
    rows[6] |= {"v14": None}
    rows[7] |= {"is_fraud": None}
    return rows


_CODE_LISTS = [
    ("menu", "P1", "sushi", 10),
    ("menu", "P2", "ramen", 12),
    ("menu", "P3", "ramen", 7),
    ("menu", "P4", "Sushi", None),
    ("menu", "P5", "éclair", MAX_INT),
    ("menu", "P6", "never sold", 1),
    ("menu", "P7", "😀 cake", 3),
    ("menu", "P8", "\uff21 tea", -2),
    ("pizza", "1", "Meaty", None, "1, 10,,4 "),
    ("pizza", "2", "Green", None, "null"),
    ("pizza", "3", "Old Three", None, ""),
    ("pizza", "4", "Green", None, "4,4, 99, null"),
    ("pizza", "05", "Padded", None, None),
    ("topping", "1", "Bacon"),
    ("topping", "4", "Cheese"),
    ("topping", "10", "Cheese"),
    ("sector", "s01", "Farms", None, None, "A", "Land"),
    ("sector", "s02", "Farms", None, None, "A", "Land"),
    ("sector", "s03", "Mills", None, None, None, None),
    ("sector", "s04", "Shops", None, None, "B", "Town"),
    ("sector", "s20", "Treaties", None, None, "B", "Town"),
    ("sector", "GO", "Output", None, None, "GO", "Output"),
    ("neighborhood", "0100", "North"),
    ("neighborhood", "0101", "North"),
    ("neighborhood", "0200", "Süd 'Side'"),
    ("neighborhood", "0300", "Nobody Lives Here"),
]

_PURCHASES = [
    *[(1, _january_date(9), "P2")] * 2,
    (1, _january_date(9), "unknown"),
    (1, _january_date(10), "P1"),
    (1, _january_date(10), "P3"),
    (1, _january_date(17), "P2"),
    (1, _january_date(18), "P2"),
    (1, _january_date(30), "P1"),
    (1, _january_date(31), "P1"),
    (1, None, "P1"),
    (2, _january_date(1), "P7"),
    (2, _january_date(1), "P8"),
    (3, _january_date(1), None),
    (3, _january_date(20), "p1"),
    (4, _january_date(2), "P4"),
    (4, date(1969, 12, 31), "P4"),
    (5, None, "P3"),
    *[(MAX_LONG, _january_date(5), "P5")] * 3,
    (-MAX_LONG, _january_date(5), "P1"),
    (None, _january_date(3), "P1"),
    (None, _january_date(3), "P1"),
    (None, None, None),
]

_MEMBERS = [
    (1, _january_date(10), 1, 3, 10, 0, MAX_INT, None, 1, 5),
    (2, None, 1, 1, 20, 5, -MAX_INT - 1, None, None, 5),
    (3, _january_date(7), 1, 2, 30, None, 0, None, None, 6),
    (4, _january_date(8), 1, None, 45, 9, 7, None, None, None),
    (6, date(2020, 1, 3), 1, 1, 50, 2, 1, None, None, 5),
    (MAX_LONG, date(2004, 12, 31), 1, 2, 3, 4, 5, None, None, 5),
]

# 02:30 on this date falls in the North American daylight saving time gap.
_DST_GAP_TIMESTAMP = datetime(2021, 3, 14, 2, 30, 59)

_ORDER_LINES = [
    *[(1, 1, 1, "4, 1", "9,6", _DST_GAP_TIMESTAMP)] * 2,
    (1, 2, 1, "10", "10", datetime(2021, 3, 14, 1, 59)),
    (1, None, None, "", "null", None),
    (2, 1, 1, " 3 ", " ", datetime(2021, 1, 1, 10, 3)),
    (2, 1, 4, "NULL", "4,4,,77", datetime(2021, 1, 1, 10, 4)),
    (3, 2, 1, "3", "1", datetime(2021, 11, 7, 1, 30)),
    (4, 3, 5, None, " null", datetime(1969, 12, 31, 23, 59, 30)),
    (5, 3, 2, "null", "\t4", datetime(2021, 1, 3)),
    (6, None, 1, "4", "6, 9", datetime(2021, 1, 3, 23, 59, 59, 999999)),
    (99, 4, 2, "1", "1", datetime(2021, 1, 4)),
]

_RUNNER_ORDERS = [
    (1, 1, "2021-03-14 03:10:00", "12km", "20 mins", None, 5),
    (2, 1, "2021-01-01 10:00:59", " +8.5 km ", "1h 05", "", None),
    (3, 2, "2021-11-07 02:15:00", "3,5 km", "0 mins", "Customer Cancellation", 1),
    (4, None, "1970-01-01 00:00:00", "7 KM", "99999999999", "customer cancellation", 3),
    (5, 3, "2021-02-30 10:00:00", "NaN", "unknown", "null", None),
    (6, 3, "2021-01-04T00:10:00", "1km2", "٣٠", "Customer Cancellation ", None),
    (7, 3, "2021-01-04 24:00:00", "-4", "000000000000007", None, 2),
    (8, 4, "2021-01-04 00:10:00\n", "5.\n", None, "Restaurant Cancellation", None),
    (9, 4, "0000-01-01 00:00:00", "1e3", "2147483647", None, None),
    (10, 4, "2021-01-04 10:00:60", ".5", "", None, None),
    (11, 4, "2021-1-4 10:00:00", "6\n", "0", None, None),
]

_RACE_RESULTS = [
    *[(1, 2010, 2, "ring", "Ana", 1, 1)] * 2,
    (2, 2010, 2, "ring", "Ana ", 1, 3),
    (1, 2010, 3, None, "ANA", 1, None),
    (1, 999, None, "ring", "Ana", 0, 8),
    (1, None, 1, "ring", None, 1, 1),
    (1, 2011, 1, "park", "Béa", None, 1),
]

_SUPPLY_ROWS = [
    _make_supply_row("AA", "s01", "AA", 1000.0, 1000.0),
    _make_supply_row("AA", "s01", "BB", 1.5, NAN, 4.0, -3.0, 0.25),
    _make_supply_row("AA", "s02", "BB", 1.0, 2.0, INF, None),
    _make_supply_row("AA", "GO", "aa", 2.5, 2.0, -0.0, 0.0, 0.25),
    _make_supply_row("AA", "IC", "TOT", 500.0),
    _make_supply_row("AA", "GO", "TOT", 160.0, 3200.0, 0.0, NAN, 8.5),
    _make_supply_row("BB", "GO", "TOT", 10.0, -5.0, 2.5),
    _make_supply_row("CC", "s01", "AA", 3.0),
    _make_supply_row("DD", "GO", "TOT", None),
    _make_supply_row("", "s01", "a/b=c", 0.25),
    _make_supply_row("007", "GO", "TOT", 1234567.0),
]

_FETCH_TIMESTAMPS = [datetime(2022, 7, day, 23, 59) for day in (20, 18, 19)]
_SEARCH_BASE_URL = "https://rentals.example/apartments"
_PAGES = [
    (
        1,
        f"{_SEARCH_BASE_URL}/tówn/page-007",
        _FETCH_TIMESTAMPS[0],
        card(
            "Studio Long Lane 1",
            "0100 AB Town (Old (Side))",
            "€1,750",
            "50 m²",
            "2",
            "Shell",
        )
        + card('House "A", B\\', "0200 CD Two Words (X)", "1,200 - 1,400", "12.5", "1")
        + f"<!-- {card('Hidden Away')} --><script>{card('Hidden Too')}</script>"
        + card("Room", "0100", "on request", "", " &nbsp;", "")
        + card()
        + card("House  Gap", "0100  AB", "4499", "199", "0", "Furnished"),
    ),
    (
        2,
        f"{_SEARCH_BASE_URL}/tówn/page-007",
        _FETCH_TIMESTAMPS[1],
        card("House Long Lane 1", "0100 AB Town ()", "900", "20", "1")
        + card(
            "<b>Loft</b> Caf&eacute;\nRow", "0999 ZZ Town ()", "4500", "30", "1", "null"
        )
        + card("House Wide Way", "0101 AA Town", "9" * 20, "200", "3")
        + card("Barn Wide Way 2", "0101 AA Town", "800", "200", "3")
        + card("Studio Short Way", "0999 ZZ", "600", "25", "1")
        + card(None, "0200 CD", "700", "35", "2"),
    ),
    (3, f"{_SEARCH_BASE_URL}/town/page-1234567890", _FETCH_TIMESTAMPS[2], None),
    (4, f"{_SEARCH_BASE_URL}/a/b/page-1", _FETCH_TIMESTAMPS[2], ""),
    (
        5,
        f"{_SEARCH_BASE_URL}/town/page-2\n",
        _FETCH_TIMESTAMPS[2],
        "<h1>Too many requests</h1>",
    ),
]

_SAMPLE_COORDINATES = {"lat": 52.25, "lng": 4.5}
_GEOCODER_REPLIES = [
    (1, "0100AB", reply({"lat": 1.5})),
    (2, "0100AB", reply(_SAMPLE_COORDINATES)[:-1]),
    (3, "0100AB", reply(_SAMPLE_COORDINATES) + " trailing"),
    (4, "0100AB", reply({"lat": "52.1", "lng": True})),
    (5, "0100AB", reply({"lng": -4, "lat": 5e1}, _SAMPLE_COORDINATES)),
    (6, "0100AB", reply(_SAMPLE_COORDINATES)),
    (7, "0200CD", reply({}, _SAMPLE_COORDINATES)),
    (8, "0200cd", reply(_SAMPLE_COORDINATES)),
    (9, "0999ZZ", "\r\n " + reply({"lat": 86, "lng": 0})[:-1] + ", 3, null]\n"),
    (10, "0101AA", reply(_SAMPLE_COORDINATES)[1:-1]),
    (11, "0101AA", reply(_SAMPLE_COORDINATES).replace('"', "'")),
    (12, "0101AA", reply({"lat": NAN, "lng": 1})),
    (13, "0101AA", json.dumps([reply(_SAMPLE_COORDINATES)[1:-1]])),
    (14, "0101AA", reply({"Lat": 1, "lng": [2]})),
    (15, "0101AA", reply({"lat": {"value": 1}, "lng": -180})),
    (16, "0101AA", reply({"lat": -85, "lng": -180})),
    (17, "", "[]"),
    (18, "null", "null"),
    (19, " 01", ""),
    (20, 'a,"b', None),
    (21, "\\", ' "\\",\r\nreply_id,zipcode_num,reply\r é '),
]

_HOUSES = [
    {
        "house_id": 1,
        "sale_price": 100.0,
        "living_area": 10,
        "neighborhood": "b",
        "alley": "",
    }
    | {"lot_frontage": NAN, "exter_qual": "Fa", "pool_qc": "Po", "total_bsmt_sf": 2501},
    {
        "house_id": 2,
        "sale_price": 300.0,
        "living_area": 20,
        "neighborhood": "b",
        "fence": "12",
    }
    | {"lot_frontage": INF, "year_built": 1923, "bsmt_qual": "NG", "total_bsmt_sf": 10},
    {
        "house_id": 3,
        "sale_price": 1e7,
        "living_area": 5,
        "neighborhood": "B",
        "fence": "1.5",
    }
    | {
        "lot_frontage": 125.5,
        "year_built": 2000,
        "bsmt_qual": "NB",
        "total_bsmt_sf": 11,
    },
    {"house_id": 4, "sale_price": 250.0, "living_area": 7, "bldg_type": 'a,"b"\nc'}
    | {
        "mas_vnr_type": "None",
        "kitchen_qual": "Ex",
        "total_bsmt_sf": 12,
        "electrical": "-3",
    },
    {
        "house_id": 5,
        "sale_price": INF,
        "living_area": 9,
        "neighborhood": "😀",
        "total_bsmt_sf": 9,
    },
    {"house_id": 6, "sale_price": NAN, "living_area": 0, "neighborhood": "\uff21"},
    {"house_id": 7, "sale_price": 5.0, "living_area": -1, "bsmt_exposure": "Gd "},
    {"house_id": 8},
]

EDGE_CASE_TABLES = {
    "code_lists": _CODE_LISTS,
    "purchases": _PURCHASES,
    "loyalty_members": _MEMBERS,
    "customer_orders": _ORDER_LINES,
    "runner_orders": _RUNNER_ORDERS,
    "race_results": _RACE_RESULTS,
    "supply_rows": _SUPPLY_ROWS,
    "listing_pages": _PAGES,
    "geocoder_replies": _GEOCODER_REPLIES,
    "rent_requests": [
        *[(1, _FETCH_TIMESTAMPS[0], "House", "Unfernished", "North", 1, 200)] * 2,
        (2, _FETCH_TIMESTAMPS[0], "house", "Unfurnished", "north", 0, 201),
        (3, _FETCH_TIMESTAMPS[0], None, None, None, None, None),
        (4, _FETCH_TIMESTAMPS[0], "Studio", "Furnished", "Süd 'Side'", 5, 19),
        (5, _FETCH_TIMESTAMPS[0], "Studio", "", "0100", MAX_INT, MAX_INT),
    ],
    "houses": _HOUSES,
    "card_transactions": _make_transactions(),
    "pages": [
        (1, None, None),
        (2, "x", "<body><p>one<p>two"),
        (3, "x", "</p><![bad]><body"),
    ],
}
