"""Synthetic feeds with frequent data quality issues of every kind, many ID collisions and one hot key per ID type."""

from __future__ import annotations

import random
from datetime import date, timedelta
from pathlib import Path

from carelake.domain import CARE_LEVEL_COLUMNS, DATE_COLUMNS, FEED_COLUMNS, SHIFTS
from tests.support import write_access_lists, write_feeds

_BAD_DATES = [
    "3/7/2025",
    "12/31/2024",
    "13/1/2025",
    "2025-02-30",
    "2025-1-5",
    " 2025-03-01",
    "2025-03-01\n",
    "TBD",
]
_EDGE_DATES = [
    "2024-12-31",
    "2025-01-01",
    "2025-03-31",
    "2025-06-29",
    "2025-06-30",
    "2025-07-01",
    "2026-01-01",
]
_BAD_NUMBERS = ["$5", "5,275", "8h", "3d", "NaN", "Infinity", "1e999", "", "\t4"]
_LEVELS = [
    "AL",
    "\tal",
    "Assisted Living",
    "IL",
    "INDEPENDENT\xa0",
    "mc",
    " Memory",
    "Respite ",
    "A.L.",
    "",
]
_RATES = [
    "{'Caregiver': 20.25, 'LPN': 30.5, 'RN': 44.75}",
    "{'RN': 41.5, 'Dining': 18.0}",
    "19.5",
    "0",
    "-4",
    "{}",
    '{"RN": "43.5", "LPN": None, "Caregiver": -2,}',
    "{'rn': 9.0, 'RN': 1.0, 'RN': 2.0}",
    "{'LPN': 31.0, 'RN': ",
]
_CHOICES = {
    "community_id": ["C001"] * 6
    + ["C002", "C006", "C010", "C010", "C014", "C015", "c001", " C001"],
    "first_name": ["Ada", " ada", "Åsa", "Bo", "Cy", "Di", "Ed", "\xa0"],
    "last_name": [
        "Oak",
        "OAK\t",
        "Elm",
        "Fir",
        "Ash",
        "Yew",
        "Bay",
        "Box",
        "Fig",
        "Ivy",
        "",
    ],
    "dob": [
        "1900-01-01",
        "1940-05-05",
        "1941-06-06",
        "1938-01-31",
        "1950-12-24",
        "5/5/1940",
    ],
    "gender": ["M", "F"],
    "mobility_status": ["Cane", None, None],
    "acuity_score": ["1", "10", "3", "5.5", " 7 ", "1e1", "0", "11", "-5", "8"],
    "incident_type": ["Fall", "Fall", "Fall", "fall", "Skin Tear"],
    "severity": ["1", "2", "4", "5", "4.5", "9", "0"],
    "reason": ["Admission", "Acuity Increase"],
    "unit_type": ["IL", "AL", "MC", "al ", "Suite"],
    "snapshot_date": [f"2025-0{month}-01" for month in (1, 2, 3, 4, 6)] * 3
    + ["2025-02-15", "2024-12-01", "soon"],
    "monthly_rent": ["4000", "4000", "4.5e3", "5000", "0", "-1"],
    "monthly_rate": ["3900", "4000", "5100.5", "0", "-1"],
    "move_out_reason": [
        "Deceased",
        "Financial",
        "financial",
        "Other",
        "Other ",
        "Ａ",
        "\U0001f3e0",
    ],
    "role": ["Caregiver", "Caregiver", "RN", "RN", "LPN", "LPN", "Dining", "rn"],
    "hours_worked": ["8", "12", "16", "24.5", "7.75", "0", "-8", "41"],
    "hourly_rate": _RATES,
    "rating": ["1", "2", "3", "4", "5", "2.5", "0", "6"],
    "review_text": [
        "Kind staff.\nWarm meals!",
        'Cold "soup", rude staff',
        "Cold meals",
        "祖父は元気です。",
        " ",
        "!!",
    ],
    "response_text": ["Thank you", None],
    "lead_source": ["Mailer", "Referral", "referral"],
    "status": ["Won", "Won", "Lost", "Lost", "Open", "won"],
    "lost_reason": ["Price", "Stayed Home", "price"],
}
_ID_COUNTS = {
    "resident_id": 60,
    "unit_id": 25,
    "lease_id": 150,
    "employee_id": 6,
    "reported_by": 6,
}
# There is no April file, and some file names contain no valid month or two months.
_FILE_SUFFIXES = ["_2025_01", "_2025_02", "_2025_03", "_2025_05", "_2025_06"] * 5 + [
    "_2024_12",
    "_2025_07",
    "_2025_13",
    "_final",
    "_2025_02_v_2025_06",
]


def generate_messy_rows(feed: str, seed: int = 0) -> list[dict[str, str | None]]:
    """Generate random raw rows for a feed, including duplicates within and across source files."""
    rng = random.Random(f"{feed}-{seed}")

    def pick_file_name() -> str:
        return f"{feed}{rng.choice(_FILE_SUFFIXES)}.csv"

    rows = [
        {
            **{column: _random_value(rng, column) for column in FEED_COLUMNS[feed]},
            "source_file": pick_file_name(),
        }
        for _ in range(3000 if feed == SHIFTS else 400)
    ]
    rows += rng.choices(rows, k=40) + [
        {**row, "source_file": pick_file_name()} for row in rng.choices(rows, k=40)
    ]
    rng.shuffle(rows)
    return rows


def _random_value(rng: random.Random, column: str) -> str | None:
    if rng.random() < (
        0.6 if column in ("discharge_date", "move_out_date", "responded_at") else 0.06
    ):
        return None
    if column in CARE_LEVEL_COLUMNS:
        return rng.choice(_LEVELS)
    if column in _CHOICES:
        is_numeric = _CHOICES[column][0].isdigit()
        return rng.choice(
            _BAD_NUMBERS if is_numeric and rng.random() < 0.08 else _CHOICES[column]
        )
    if column in DATE_COLUMNS:
        day = date(2024, 12, 15) + timedelta(rng.randrange(210))
        return (
            rng.choice(_BAD_DATES + _EDGE_DATES)
            if rng.random() < 0.2
            else day.isoformat()
        )
    is_hot_key = column in _ID_COUNTS and rng.random() < 1 / 3
    prefix = "E" if column == "reported_by" else column[0].upper()
    return f"{prefix}{0 if is_hot_key else rng.randrange(_ID_COUNTS.get(column, 1000))}"


def write_messy_tables(folder: Path, seed: int = 0) -> str:
    """Write the eight feeds and both access lists."""
    write_access_lists(
        folder,
        regional=[
            ("a@x.example", "South"),
            ("A@X.example", "South"),
            ("a@x.example", None),
            ("b@x.example", "South"),
            ("b@x.example", "Southwest"),
            ("c@x.example", None),
            ("d@x.example", "C001"),
            ("e@x.example", "All"),
            (" f@x.example", "Pacific Northwest"),
            (None, "South"),
            ("Nobody@homes.example", "Southwest"),
        ],
        community=[
            ("a@x.example", "C001"),
            ("A@x.example", "C001"),
            ("g@x.example", "C010"),
            ("h@x.example", "South"),
            ("i@x.example", "C001"),
            ("i@x.example", "C002"),
            ("j@x.example", "C015"),
            ("k@x.example", "C003"),
        ],
    )
    return write_feeds(
        folder, **{feed: generate_messy_rows(feed, seed) for feed in FEED_COLUMNS}
    )
