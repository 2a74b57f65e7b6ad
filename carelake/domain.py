"""Domain constants for the operator's business and its exports: feeds, categories, regions and periods."""

from __future__ import annotations

from calendar import monthrange
from dataclasses import dataclass
from datetime import date

RESIDENTS = "pcc_residents"
INCIDENTS = "pcc_incidents"
CARE_HISTORY = "pcc_care_history"
UNITS = "yardi_units"
LEASES = "yardi_leases"
SHIFTS = "adp_shifts"
REVIEWS = "gbp_reviews"
LEADS = "hubspot_leads"

# The documented columns of each feed, in export order.
FEED_COLUMNS = {
    RESIDENTS: (
        "resident_id",
        "community_id",
        "first_name",
        "last_name",
        "dob",
        "gender",
        "admit_date",
        "discharge_date",
        "care_level",
        "acuity_score",
        "mobility_status",
    ),
    INCIDENTS: (
        "incident_id",
        "resident_id",
        "community_id",
        "incident_date",
        "incident_type",
        "severity",
        "reported_by",
    ),
    CARE_HISTORY: (
        "resident_id",
        "change_date",
        "previous_level",
        "new_level",
        "reason",
    ),
    UNITS: ("unit_id", "community_id", "unit_type", "monthly_rent", "snapshot_date"),
    LEASES: (
        "lease_id",
        "resident_id",
        "unit_id",
        "community_id",
        "move_in_date",
        "move_out_date",
        "move_out_reason",
        "monthly_rate",
    ),
    SHIFTS: (
        "shift_id",
        "community_id",
        "employee_id",
        "role",
        "shift_date",
        "hours_worked",
        "hourly_rate",
    ),
    REVIEWS: (
        "review_id",
        "community_id",
        "review_date",
        "rating",
        "review_text",
        "response_text",
        "responded_at",
    ),
    LEADS: (
        "lead_id",
        "community_id",
        "lead_source",
        "created_date",
        "tour_date",
        "deposit_date",
        "move_in_date",
        "status",
        "lost_reason",
    ),
}
COMMUNITY_FEEDS = tuple(
    feed for feed, columns in FEED_COLUMNS.items() if "community_id" in columns
)
LINEAGE_COLUMNS = ("source_file", "ingestion_timestamp")

# A column's data type is determined by its name, regardless of the source feed.
DATE_COLUMNS = frozenset(
    {
        "admit_date",
        "change_date",
        "created_date",
        "deposit_date",
        "discharge_date",
        "dob",
        "incident_date",
        "move_in_date",
        "move_out_date",
        "responded_at",
        "review_date",
        "shift_date",
        "snapshot_date",
        "tour_date",
    }
)
NUMBER_COLUMNS = frozenset(
    {
        "acuity_score",
        "hours_worked",
        "monthly_rate",
        "monthly_rent",
        "rating",
        "severity",
    }
)
CARE_LEVEL_COLUMNS = frozenset({"care_level", "new_level", "previous_level"})

# Field values treated as null in a CSV export.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Canonical care levels, from lowest to highest, mapped to their accepted lowercase spellings.
CARE_LEVEL_SPELLINGS = {
    "Independent Living": ("il", "independent", "independent living"),
    "Assisted Living": ("al", "assisted", "assisted living"),
    "Memory Care": ("mc", "memory", "memory care"),
}
CARE_LEVELS = tuple(CARE_LEVEL_SPELLINGS)

# Documented value ranges (inclusive).
ACUITY_RANGE = (1, 10)
SEVERITY_RANGE = (1, 5)
SEVERE_RANGE = (4, 5)
RATING_RANGE = (1, 5)
LOW_RATING_RANGE = (1, 2)

CARE_ROLES = ("Caregiver", "Med Tech", "LPN", "RN")
ROLES = (*CARE_ROLES, "Admin", "Maintenance", "Dining")
UNKNOWN_BIRTH_DATE = date(1900, 1, 1)


@dataclass(frozen=True)
class Region:
    """A management region covering the communities in one state."""

    name: str
    state: str
    communities: tuple[str, ...]


def _community_ids(first: int, last: int) -> tuple[str, ...]:
    return tuple(f"C{number:03d}" for number in range(first, last + 1))


REGIONS = (
    Region("Pacific Northwest", "Oregon", _community_ids(1, 5)),
    Region("Southwest", "Arizona", _community_ids(6, 9)),
    Region("South", "Texas", _community_ids(10, 14)),
)
COMMUNITY_IDS = tuple(
    community for region in REGIONS for community in region.communities
)


@dataclass(frozen=True)
class Period:
    """An inclusive date range."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"A period cannot end ({self.end}) before it starts ({self.start})"
            )

    @classmethod
    def month_of(cls, day: date, offset: int = 0) -> Period:
        """Return the calendar month containing `day`, shifted by `offset` months."""
        year, month = divmod(day.year * 12 + day.month - 1 + offset, 12)
        return cls(
            date(year, month + 1, 1),
            date(year, month + 1, monthrange(year, month + 1)[1]),
        )

    def __contains__(self, other: Period) -> bool:
        return self.start <= other.start and other.end <= self.end

    def __str__(self) -> str:
        return f"{self.start} to {self.end}"

    def overlap(self, other: Period) -> Period | None:
        """Return the intersection of the two periods, or None if they do not overlap."""
        start = max(self.start, other.start)
        end = min(self.end, other.end)
        return Period(start, end) if start <= end else None

    def months(self) -> list[Period]:
        """Return the full calendar months that overlap this period."""
        num_months = (
            (self.end.year - self.start.year) * 12
            + self.end.month
            - self.start.month
            + 1
        )
        return [Period.month_of(self.start, offset) for offset in range(num_months)]


# Default date ranges for the date dimension and for reports.
CALENDAR = Period(date(2025, 1, 1), date(2025, 12, 31))
REPORTING_PERIOD = Period(date(2025, 1, 1), date(2025, 6, 30))

# Default run timestamp for jobs: the morning after the reporting period closes.
CLOSING_RUN_TIMESTAMP = "2025-07-01T06:00:00"
