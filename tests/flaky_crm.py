"""Fake CRM API for testing the fetch commands.

`flaky` fails on page 2 of the "User" performer's logs; `repaired` never fails.
"""

from tests.builders import entry, log_body, person, user_body


def repaired(request: dict) -> tuple[int, str]:
    page_number = request["page_number"]
    if "banned" in request:
        return 200, user_body([person(str(page_number))] if page_number <= 4 else [])
    created_at = f"{request['start_date']} 10:00:00"
    change = entry(
        f"{request['performer_type']} {created_at} {page_number}", createdAt=created_at
    )
    return 200, log_body([change], pagesCount=3)


def flaky(request: dict) -> tuple[int, str]:
    if request.get("performer_type") == "User" and request["page_number"] == 2:
        return 503, "<html>"
    return repaired(request)


def interrupted(request: dict) -> tuple[int, str]:
    """Serve a nine-page user directory in which pages 3 to 6 return HTTP 503."""
    page_number = request["page_number"]
    if 3 <= page_number <= 6:
        return 503, "<html>"
    return 200, user_body([person(str(page_number))] if page_number <= 9 else [])
