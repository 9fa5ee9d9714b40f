"""Business configuration: CRM code mappings and job date windows."""

import json
from dataclasses import dataclass
from datetime import date, timedelta

# CRM identifiers for the two performer types whose changes are loaded.
HUMAN = "User"
AUTOMATION = "OrderTriggerInterface"
BOTH_FEEDS = (HUMAN, AUTOMATION)

PAGE_SIZE = 100


@dataclass(frozen=True)
class Funnel:
    """The status codes, add-on category and units of one CRM account."""

    intake: tuple[int, ...] = (10, 27, 30, 18)
    in_call: int = 4
    approved: int = 3
    rejected: int = 13
    trash: int = 32
    shipped: int = 11
    bought: int = 6
    returned: int = 7
    addon_category: str = "8"
    money_divisor: int = 100
    duration_divisor: int = 60

    def __post_init__(self) -> None:
        if self.money_divisor <= 0 or self.duration_divisor <= 0:
            raise ValueError("money_divisor and duration_divisor must be positive")

    @classmethod
    def from_json(cls, text: str) -> "Funnel":
        """Parse settings from a JSON object, using defaults for missing keys."""
        settings = json.loads(text)
        if "intake" in settings:
            settings["intake"] = tuple(settings["intake"])
        return cls(**settings)


@dataclass(frozen=True)
class DateWindow:
    """The time range from 00:00 on `start` to 00:00 on `end`."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"the window ends on {self.end}, before its start on {self.start}"
            )

    def days(self) -> list[date]:
        """Return the dates from `start` (inclusive) to `end` (exclusive)."""
        return [
            self.start + timedelta(days=n) for n in range((self.end - self.start).days)
        ]


DEFAULT_FUNNEL = Funnel()

# Default one-day load and reporting window for the named queries.
DEFAULT_WINDOW = DateWindow(date(2024, 9, 12), date(2024, 9, 13))
