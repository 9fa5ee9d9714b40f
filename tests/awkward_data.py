"""Generate synthetic input tables full of edge cases, including corrupt responses.

The data is skewed: a single user, order, entry id, load and directory id each account for about a
third of their table. Timestamps include ties, midnights and times in a daylight saving gap, and
nullable fields are often null.
"""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

from tests import builders

_STATUS_TRANSITIONS = [
    (10, 4),
    (27, 4),
    (4, 3),
    (4, 3),
    (4, 13),
    (30, 32),
    (3, 11),
    (11, 6),
    (11, 7),
    (13, 30),
]
_STATUSES = [10, 27, 30, 18, 4, 3, 13, 32, 11, 6, 7, 21, 99, None]
_EDGE_CASE_IDS = [
    "07",
    "",
    " 7",
    "7\n",
    "-3",
    "+4",
    "1.0",
    "٧",
    "svc",
    "1234567890123456789",
]
_EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "2024-09-12",
    "2024-9-12 10:00:00",
    "2024-09-12T10:00:00",
    "2024-09-12 10:00:00\n",
    "2024-09-12 10:00:00.5",
    "2024-09-12 24:00:00",
    "2024-02-30 10:00:00",
    "0000-00-00 00:00:00",
]
_NAMES = ["Ann", "ann", "Ёж", "", 'a "b"\n', "😀", "￮", None]
_ROLES = ["Sales", "Sales ", "sales", "Вторая линия", "", None]
_PERFORMERS = [
    "User",
    "User",
    "User",
    "OrderTriggerInterface",
    "OrderTriggerInterface",
    "Api",
]


def write_edge_case_tables(data_dir: Path, seed: int = 0) -> str:
    factory = _RandomRowFactory(random.Random(seed))
    return builders.write_tables(
        data_dir,
        stored_logs=[factory.log_row(number) for number in range(1200)],
        order_changes=factory.with_copies(
            [factory.delivery(number) for number in range(1200)]
        ),
        log_pages=factory.with_copies(
            [factory.log_page(number) for number in range(150)]
        ),
        user_pages=factory.with_copies(
            [factory.user_page(number) for number in range(40)]
        ),
        user_records=factory.with_copies(
            [factory.user_record(number) for number in range(500)]
        ),
        stored_users=[
            factory.stored_user(str(user_id))
            for user_id in [*range(2, 60, 2), 7, *_EDGE_CASE_IDS]
        ],
    )


class _RandomRowFactory:
    def __init__(self, rng: random.Random):
        self.chance = rng
        self.pick = rng.choice

    def log_row(self, number: int) -> dict:
        old_status, new_status = self.edge()
        row = {
            "created_at": self.time()
            + timedelta(microseconds=self.pick([0, 0, 0, 1, 250_000])),
            "user_id": self.sometimes(0.02, -3, self.skewed(40)),
            "new_resp_user_id": self.user_id(),
            "old_resp_user_id": self.sometimes(0.7, None, self.user_id()),
            "order_id": self.skewed(120),
            "old_status_id": old_status,
            "old_status_name": self.pick(_NAMES),
            "new_status_id": new_status,
            "new_status_name": self.pick(_NAMES),
            "cart_total": self.total(),
            "duration": self.duration(),
            "new_category_id": self.stored_list(),
            "old_category_id": self.stored_list(),
        }
        return {**self.holed(row, 0.05), "id": str(number)}

    def entry(self) -> dict:
        order_id = self.sometimes(0.02, "draft", self.skewed(120))
        old, new = (self.snapshot(order_id, status) for status in self.edge())
        audit_entry = builders.entry(
            str(self.skewed(2400)),
            createdAt=self.sometimes(
                0.05, self.pick(_EDGE_CASE_TIMESTAMPS), str(self.time())
            ),
            performer={"id": self.user_id()},
            action=self.sometimes(
                0.1, self.pick(["CREATE", "DELETE", "update"]), "UPDATE"
            ),
            old=old,
            new=new,
            duration=self.duration(),
        )
        return self.holed(audit_entry, self.pick([0, 0, 0, 0.04]))

    def snapshot(self, order_id, status) -> dict:
        responsible = [
            self.pick([None, self.user_id()]) for _ in range(self.chance.randrange(3))
        ]
        status = self.sometimes(0.02, self.pick(["04", "new"]), status)
        return builders.snapshot(
            order_id, status, self.total(), self.categories(), responsible
        )

    def delivery(self, number: int) -> dict:
        return builders.delivery(
            number,
            self.entry(),
            received_at=self.time(),
            entity_type=self.sometimes(0.05, self.pick(["Product", None]), "Order"),
            performer_type=self.pick([*_PERFORMERS, None]),
        )

    def log_page(self, number: int) -> dict:
        entries = [
            self.sometimes(0.02, None, self.entry())
            for _ in range(self.pick([0, 3, 25]))
        ]
        body = builders.log_body(
            self.sometimes(0.05, None, entries),
            itemsCount=self.pick([50, 50, 50, 51, None]),
            pagesCount=self.pick([1, 2, 3, 3, 250, 0, -1, None]),
        )
        return builders.log_page(
            number,
            fetched_at=self.time(),
            load_id=self.skewed(30),
            entity_type=self.sometimes(0.05, "Product", "Order"),
            performer_type=self.pick(_PERFORMERS),
            page_number=self.pick([1, 1, 1, 2, 2, 3, 4, 0]),
            **self.response(body),
        )

    def person(self) -> dict:
        names = self.pick(_NAMES[:2]), self.sometimes(0.1, self.pick(_NAMES), "Lee")
        return self.holed(
            builders.person(self.user_id(), *names, self.pick(_ROLES)), 0.04
        )

    def user_page(self, number: int) -> dict:
        users = [
            self.sometimes(0.05, None, self.person())
            for _ in range(self.pick([0, 4, 9]))
        ]
        response = self.response(builders.user_body(self.sometimes(0.05, None, users)))
        banned = self.chance.random() < 0.2
        return builders.user_page(
            number, fetched_at=self.time(), banned=banned, **response
        )

    def user_record(self, number: int) -> dict:
        banned = self.pick([False, False, True, None])
        return builders.user_record(
            number, self.person(), fetched_at=self.time(), banned=banned
        )

    def stored_user(self, user_id: str) -> dict:
        names = {"first_name": self.pick(_NAMES), "last_name": self.pick(_NAMES)}
        return {"id": user_id, **names, "role_name": self.pick(_ROLES)}

    def response(self, body: str) -> dict:
        pretty = json.dumps(
            {**json.loads(body), "extra": [{}]}, indent=1, ensure_ascii=False
        )
        malformed = [
            None,
            "",
            "<html>",
            '{"data": null}',
            '{"data": {}}',
            "null",
            f"[{body}]",
        ]
        malformed += [
            body[:-1],
            body[: len(body) // 2],
            body + "}",
            body + body,
            f"{body},{body}",
        ]
        return {
            "http_status": self.sometimes(0.1, self.pick([None, 304, 400, 503]), 200),
            "body": self.sometimes(
                0.2, self.pick(malformed), self.pick([body, f"\n{pretty}\n"])
            ),
        }

    def edge(self) -> tuple:
        return self.sometimes(
            0.3,
            (self.pick(_STATUSES), self.pick(_STATUSES)),
            self.pick(_STATUS_TRANSITIONS),
        )

    def time(self) -> datetime:
        # Daylight saving in America/Santiago skips the first hour of 8 September 2024.
        midnight = datetime(
            2024, 9, self.pick([1, 1, 3, 7, 8, 11, 12, 12, 12, 12, 13, 17])
        )
        offset = timedelta(
            minutes=30 * self.chance.randrange(48), seconds=self.pick([0, 0, 1, 59])
        )
        return midnight + self.sometimes(0.15, timedelta(0), offset)

    def user_id(self) -> str:
        return self.sometimes(0.05, self.pick(_EDGE_CASE_IDS), str(self.skewed(40)))

    def total(self) -> float:
        return self.pick([0, 1, 100, 101, 333, -250, 12.5, 99_900, 7e11])

    def duration(self) -> int:
        return self.pick([0, 1, 5, 59, 60, 200, 1800, 3600, 86_400, 86_401, -90])

    def categories(self) -> list[str]:
        size = self.pick([0, 1, 1, 2, 3, 12])
        return self.chance.choices(["1", "8", "18", "80", "2", "", "é"], k=size)

    def stored_list(self) -> str:
        joined = ",".join(self.categories())
        return self.sometimes(0.05, joined, f",{joined},")

    def skewed(self, cardinality: int) -> int:
        return self.sometimes(1 / 3, 7, self.chance.randrange(cardinality))

    def sometimes(self, probability: float, value, default):
        return value if self.chance.random() < probability else default

    def holed(self, value, null_rate: float):
        """Return a copy with each nested value replaced by None with probability `null_rate`."""
        if isinstance(value, dict):
            return dict(zip(value, self.holed(list(value.values()), null_rate)))
        if isinstance(value, list):
            return [
                self.sometimes(null_rate, None, self.holed(item, null_rate))
                for item in value
            ]
        return value

    def with_copies(self, rows: list[dict]) -> list[dict]:
        with_duplicates = rows + self.chance.choices(rows, k=len(rows) // 5)
        return self.chance.sample(with_duplicates, len(with_duplicates))
