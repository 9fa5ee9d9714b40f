"""Format-preserving permutation of calendar dates."""

import re
from contextlib import suppress
from datetime import date, datetime, timedelta

from deskfunnel.llm.feistel import FeistelCipher

FIRST_DAY = date(1900, 1, 1)
LAST_DAY = date(2099, 12, 31)
# Formats are tried in order, so ambiguous slash-separated dates are parsed as month-first.
# Month names are English.
DATE_FORMATS = (
    "%Y-%m-%d",
    "%Y/%m/%d",
    "%d.%m.%Y",
    "%d-%m-%Y",
    "%m-%d-%Y",
    "%m/%d/%Y",
    "%d/%m/%Y",
    "%d-%b-%Y",
    "%d %b %Y",
    "%d %B %Y",
    "%b %d, %Y",
    "%B %d, %Y",
)

_NUM_DAYS = (LAST_DAY - FIRST_DAY).days + 1
_SEPARATOR = re.compile(r"(\W+)")


def permute_date(value: str, cipher: FeistelCipher) -> str | None:
    """Permute a date, keeping its format and field widths; return None if invalid or out of range.

    A date has the same pseudonym in all formats that can represent every date, such as `1984-03-05`
    and `05 Mar 1984`. Others, such as `5 March 1984`, permute within the dates they can represent.
    """
    date_format, parsed_date = _parse_date(value)
    if date_format is None or not FIRST_DAY <= parsed_date <= LAST_DAY:
        return None
    widths = _field_widths(value)

    def format_date(day_offset: int) -> str:
        fields = _SEPARATOR.split(
            (FIRST_DAY + timedelta(day_offset)).strftime(date_format)
        )
        return "".join(
            field.lstrip("0") if width == 1 else field
            for field, width in zip(fields, widths)
        )

    def preserves_format(day_offset: int) -> bool:
        candidate = format_date(day_offset)
        return (
            _field_widths(candidate) == widths
            and _parse_date(candidate)[0] == date_format
        )

    return format_date(
        cipher.number(
            (parsed_date - FIRST_DAY).days, _NUM_DAYS, "date", preserves_format
        )
    )


def _parse_date(value: str) -> tuple[str, date] | tuple[None, None]:
    for date_format in DATE_FORMATS:
        # Compare separators first to skip most parse attempts.
        if _SEPARATOR.findall(date_format.replace("%", "")) == _SEPARATOR.findall(
            value
        ):
            with suppress(ValueError):
                return date_format, datetime.strptime(value, date_format).date()
    return None, None


def _field_widths(value: str) -> list[int]:
    return [len(field) for field in _SEPARATOR.split(value)]
