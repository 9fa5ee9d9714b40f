"""PII types and their detection, validation and format-preserving pseudonymisation."""

import re
from collections.abc import Callable
from dataclasses import dataclass
from math import prod

import numpy as np

from deskfunnel.llm.dates import permute_date
from deskfunnel.llm.feistel import FeistelCipher

# Value ranges of IPv4 octets with one, two and three digits.
_OCTET_RANGES = (range(10), range(10, 100), range(100, 256))
# One- and two-digit international calling codes are listed; all others have three digits.
_CALLING_CODE = re.compile(
    r"(\+([17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}))?"
)
_VALID_SSN = re.compile(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}")


@dataclass(frozen=True)
class PiiType:
    """Detection and pseudonymisation rules for one type of PII."""

    kind: str
    # Cheap prefilter regex that must match every text containing this type of PII.
    hint: str
    pattern: re.Pattern
    # Returns a pseudonym of the same length as the match, or None if the match fails validation.
    permute: Callable[[str, FeistelCipher], str | None]


def _pseudonymise_email(value: str, cipher: FeistelCipher) -> str:
    """Pseudonymise an email address, preserving the TLD and mapping each domain consistently."""
    local_part, domain = value.split("@")
    domain_name, tld = domain.rsplit(".", 1)
    permuted_name = cipher.text(domain_name, "domain")
    # The sorted pair is the same in both directions, so decryption derives the same tweak.
    tweak = "@".join(sorted([domain_name.lower(), permuted_name.lower()]))
    return f"{cipher.text(local_part, tweak)}@{permuted_name}.{tld}"


def _pseudonymise_card(value: str, cipher: FeistelCipher) -> str | None:
    """Pseudonymise a card, preserving the leading network digit and recomputing the Luhn digit."""
    if value[0] not in "23456" or value[-1] != _luhn_check_digit(value[:-1]):
        return None
    payload = value[0] + cipher.text(value[1:-1], f"card {value[0]}")
    return payload + _luhn_check_digit(payload)


def _luhn_check_digit(payload: str) -> str:
    reversed_digits = [int(char) for char in reversed(payload) if char.isdigit()]
    doubled_sum = sum(sum(divmod(2 * digit, 10)) for digit in reversed_digits[::2])
    return str(-(doubled_sum + sum(reversed_digits[1::2])) % 10)


def _pseudonymise_iban(value: str, cipher: FeistelCipher) -> str | None:
    """Pseudonymise an IBAN, preserving the country code and recomputing the check digits."""
    country = value[:2]
    check_digits = value[2:4]
    account = value[4:]
    if check_digits != _iban_check_digits(country, account):
        return None
    permuted_account = cipher.text(account, f"iban {country}")
    return country + _iban_check_digits(country, permuted_account) + permuted_account


def _iban_check_digits(country: str, account: str) -> str:
    digits = "".join(
        str(int(char, 36)) for char in f"{account}{country}00" if char != " "
    )
    return f"{98 - int(digits) % 97:02}"


def _pseudonymise_ssn(value: str, cipher: FeistelCipher) -> str | None:
    is_valid = _VALID_SSN.fullmatch
    return cipher.text(value, "ssn", is_valid) if is_valid(value) else None


def _pseudonymise_phone(value: str, cipher: FeistelCipher) -> str | None:
    """Pseudonymise the national number only, so it maps the same with or without a calling code."""
    if not 8 <= sum(map(str.isdigit, value)) <= 15:
        return None
    calling_code = _CALLING_CODE.match(value)[0]
    return calling_code + cipher.text(value[len(calling_code) :], "phone")


def _pseudonymise_ip(value: str, cipher: FeistelCipher) -> str | None:
    """Pseudonymise an IPv4 address, preserving the number of digits in each octet."""
    octets = [(int(octet), _OCTET_RANGES[len(octet) - 1]) for octet in value.split(".")]
    if any(octet not in allowed for octet, allowed in octets):
        return None
    shape = [len(allowed) for _, allowed in octets]
    flat_index = np.ravel_multi_index(
        [allowed.index(octet) for octet, allowed in octets], shape
    )
    permuted = np.unravel_index(
        cipher.number(int(flat_index), prod(shape), f"ip {shape}"), shape
    )
    return ".".join(
        str(allowed[index]) for index, (_, allowed) in zip(permuted, octets)
    )


def _compile_with_boundaries(pattern: str) -> re.Pattern:
    """Compile `pattern` so it cannot match inside a longer word or number; a time may follow."""
    return re.compile(
        rf"(?<!\w)(?<!\d[.-])(?:{pattern})(?:(?=T\d\d:)|(?!\w|[.-]\d))", re.ASCII
    )


# Overlapping matches are resolved by earliest start, then by the order of this tuple.
PII_TYPES = (
    PiiType(
        "email",
        "@",
        re.compile(
            r"(?<!\w)\w[\w.+-]{0,63}@(?:[\w-]{1,63}\.){1,8}[^\W\d_]{2,24}(?!\w)"
        ),
        _pseudonymise_email,
    ),
    PiiType(
        "iban",
        r"[A-Z]{2}\d\d",
        _compile_with_boundaries(
            r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: \d{1,3})?)"
        ),
        _pseudonymise_iban,
    ),
    PiiType(
        "card",
        r"\d{4}[ -]?\d{4}",
        _compile_with_boundaries(
            r"\d{13,19}|\d{4}([ -])(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{4,5})"
        ),
        _pseudonymise_card,
    ),
    PiiType(
        "ssn",
        r"\d-\d\d-\d{4}",
        _compile_with_boundaries(r"\d{3}-\d\d-\d{4}"),
        _pseudonymise_ssn,
    ),
    PiiType(
        "phone",
        r"\+\d|\d{3}[ .-]\d{4}",
        _compile_with_boundaries(
            r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
            r"|\+1 ?\d{3} ?\d{3} ?\d{4}"
            r"|\+[2-9](?:(?:[ -]| ?\(|\) ?)?\d){7,14}"
        ),
        _pseudonymise_phone,
    ),
    PiiType(
        "ip",
        r"\d\.\d+\.\d+\.\d",
        _compile_with_boundaries(r"\d{1,3}(?:\.\d{1,3}){3}"),
        _pseudonymise_ip,
    ),
    PiiType(
        "date",
        r"\d[./-]\d\d?[./-]\d\d|\d[ -][A-Z][a-z]{2,8}[ -]\d{4}|[a-z] \d\d?, \d{4}",
        _compile_with_boundaries(
            r"\d{4}[/-]\d\d[/-]\d\d|\d\d?[./-]\d\d?[./-]\d{4}"
            r"|\d\d?[ -][A-Z][a-z]{2,8}[ -]\d{4}|[A-Z][a-z]{2,8} \d\d?, \d{4}"
        ),
        permute_date,
    ),
)
