"""Small synthetic raw tables that cover many edge cases.

Low-cardinality ids and timestamps make these cases frequent: ties, duplicates, gaps exactly at a limit
or one microsecond over it, midnights, month and year boundaries, and an hour skipped by daylight saving.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TEXT = pa.string()
TIME = pa.timestamp("us")
MONEY = pa.decimal128(18, 2)
LONG = pa.int64()
SALE_SCHEMA = {
    "order_id": TEXT,
    "user_id": TEXT,
    "course_id": TEXT,
    "price": MONEY,
    "payment_status": TEXT,
    "sale_date": pa.date32(),
}
VISIT_SCHEMA = {
    "connection_id": TEXT,
    "user_id": TEXT,
    "visit_time": TIME,
    "device": TEXT,
    "viewed_page": TEXT,
}
ACTION_SCHEMA = {"user_id": TEXT, "event_type": TEXT, "logged_at": TIME}
LINE_SCHEMA = {"file_name": TEXT, "line_no": LONG, "line_text": TEXT}
TABLE_SCHEMAS = {
    "course_orders": {**SALE_SCHEMA, "created_at": TIME},
    "user_connections": {**VISIT_SCHEMA, "received_at": TIME},
    "order_changes": {
        "change_id": LONG,
        "change_kind": TEXT,
        **SALE_SCHEMA,
        "changed_at": TIME,
    },
    "order_csv_lines": LINE_SCHEMA,
    "connection_csv_lines": LINE_SCHEMA,
    "sale_messages": {"msg_offset": LONG, "received_at": TIME, "payload": pa.binary()},
    "activity_log": {"log_id": LONG, **ACTION_SCHEMA},
    "activity_inbox": {"inbox_seq": LONG, **ACTION_SCHEMA},
    "course_catalog": {"course_id": TEXT, "detail_page": TEXT, "list_price": MONEY},
    "revenue_targets": {
        "course_id": TEXT,
        "target_year": pa.int32(),
        "target_month": pa.int32(),
        "target_revenue": MONEY,
    },
    "orders": {
        "o_orderkey": LONG,
        "o_custkey": LONG,
        "o_orderstatus": TEXT,
        "o_totalprice": pa.float64(),
        "o_orderdate": TIME,
        "o_orderpriority": TEXT,
    },
}

CATALOG_COURSES = [
    "A",
    "a",
    "B",
    "C",
    "D",
    "～",
    "\U0001f3a8",
    'E, "live"',
    "",
    "L" * 51,
    "never sold",
]
COURSES = (
    ["A"] * 5
    + CATALOG_COURSES[:-1]
    + ["A ", "NA", "\U0001f3a8" * 50, "two\nlines", "back\\slash", None]
)
USERS = ["shared"] * 8 + ["u1", "u2", "u3", "U1", "u1 ", "", "서예", "u" * 51, None]
PAGES = [f"/c/{course}" for course in ["A"] * 5 + CATALOG_COURSES] + [
    "/",
    "",
    "/?q=" + "x" * 97,
    None,
]
DEVICES = [
    "MOBILE",
    "MOBILE",
    "DESKTOP",
    "mobile",
    "",
    " " * 20,
    "MOBILE" + " " * 15,
    None,
]
STATUSES = ["COMPLETED"] * 9 + [
    "CANCELLED",
    "CANCELLED",
    "completed",
    "COMPLETED ",
    "DELETED",
    "",
    None,
]
PRICES = ["100", "100", "100", "0.01", "0", "-100", "250.5", "1234567.89", None]
EVENT_TYPES = ["login", "click_banner", "purchase"] * 3 + [
    "search",
    "LOGIN",
    "",
    "e" * 51,
    None,
]
BASE_TIMESTAMPS = [
    datetime(2025, 3, 30, 23, 55),
    datetime(2025, 5, 31, 12),
    datetime(2025, 6, 9, 23, 30),
    datetime(2025, 12, 11, 23),
    datetime(2025, 12, 18, 23),
    datetime(2025, 12, 31, 23, 55),
    datetime(2026, 2, 28, 23),
    datetime(2026, 3, 1, 1, 30),
    datetime(2026, 3, 8, 1, 30),
    datetime(2026, 3, 31, 8),
    datetime(2026, 5, 14, 23, 30),
    datetime(2026, 5, 30, 23, 30),
    datetime(2026, 5, 31, 23, 30),
    datetime(2026, 6, 7, 23, 30),
    datetime(2026, 6, 9, 23, 30),
]
MALFORMED_PAYLOADS = [
    None,
    b"",
    b" ",
    b"{}",
    b"17",
    b"null",
    b"[{}]",
    b"{'a': 1}",
    b'{"a": ',
    b"{} x",
    b"\xff",
]


class _EdgeCaseGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def moment(self) -> datetime:
        minutes = self.pick([0, 5, 10, 30, 35, 60, 90, 150])
        micros = self.pick([0, 0, 0, 1, -1])
        return self.pick(BASE_TIMESTAMPS) + timedelta(
            minutes=minutes, microseconds=micros
        )

    def mostly(self, value):
        return value if self.random.random() > 0.06 else None

    def money(self) -> Decimal | None:
        price = self.pick(PRICES)
        return price and Decimal(price)

    def user(self) -> str | None:
        return (
            self.pick(USERS)
            if self.random.random() < 0.7
            else f"guest{self.random.randrange(80)}"
        )

    def sale(self) -> tuple:
        order_id = self.mostly(
            self.pick(["hot", "", *[f"O{self.random.randrange(250)}"] * 8])
        )
        sale_date = self.mostly(self.moment().date())
        return (
            order_id,
            self.user(),
            self.pick(COURSES),
            self.money(),
            self.pick(STATUSES),
            sale_date,
        )

    def order(self) -> tuple:
        return *self.sale(), self.mostly(self.moment())

    def foreign_order(self, order_key: int, total_price: float | None) -> tuple:
        customer_key = self.mostly(-order_key)
        status = self.pick(["F", "P", "f", None])
        return (
            order_key,
            customer_key,
            status,
            total_price,
            self.mostly(self.moment()),
            "1-URGENT",
        )

    def visit(self) -> tuple:
        ts = self.moment()
        delay = timedelta(minutes=self.pick([0, 0, 0, 30, 60, 90, 120, 4000, -300]))
        connection_id = self.mostly(
            self.pick(["c" * 51, *[f"C{self.random.randrange(700)}"] * 30])
        )
        return (
            connection_id,
            self.user(),
            self.mostly(ts),
            self.pick(DEVICES),
            self.pick(PAGES),
            ts + delay,
        )

    def action(self) -> tuple:
        return self.user(), self.pick(EVENT_TYPES), self.mostly(self.moment())

    def change(self) -> tuple:
        change_kind = self.pick(["INSERT", "UPDATE", "UPDATE", "DELETE", "delete"])
        sale = self.sale()
        return (
            change_kind,
            *(sale if change_kind != "DELETE" else (sale[0], *[None] * 5)),
            self.moment(),
        )

    def message(self) -> tuple:
        fields = {
            key: value
            for key, value in zip(SALE_SCHEMA, self.sale())
            if self.mostly(True)
        }
        if not self.mostly(True):
            fields |= self.pick(
                [{"price": "1,0"}, {"sale_date": "2026-02-30"}, {"order_id": 7}]
            )
        if not self.mostly(True):
            fields |= self.pick(
                [{"gift": True}, {"tags": ["}"]}, {"coupon": {"price": "free"}}]
            )
        payload = self.mostly(json.dumps(fields, default=str).encode())
        return self.moment(), payload or self.pick(MALFORMED_PAYLOADS)

    def line(self, values: tuple) -> str:
        def format_field(value) -> str:
            text = "" if value is None else str(value).replace("\n", " ")
            should_quote = '"' in text or "," in text or self.random.random() < 0.1
            return '"' + text.replace('"', '""') + '"' if should_quote else text

        line = ",".join(map(format_field, values))
        malformed_lines = [
            "",
            " ",
            line + ",",
            line.rpartition(",")[0] + ',"open',
            "x,y",
        ]
        return self.mostly(line) or self.pick(malformed_lines)

    def files(self, columns: list[str], make_row) -> list[tuple]:
        header, rows = ",".join(columns), []
        for file_name, n_rows in [
            ("first.csv", 250),
            ("second file.csv", 150),
            ("empty.csv", 0),
        ]:
            lines = [
                header,
                *(self.line(make_row()[: len(columns)]) for _ in range(n_rows)),
            ]
            lines += [header] * (n_rows // 100)
            rows += [
                (file_name, line_no, line) for line_no, line in enumerate(lines, 1)
            ]
        return rows

    def numbered(self, make_row, n_rows: int) -> list[tuple]:
        return [
            (row_id, *make_row())
            for row_id in self.random.sample(range(1, 200_000), n_rows)
        ]

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        return rows + self.random.choices(rows, k=len(rows) // 10)

    def tables(self) -> dict[str, list[tuple]]:
        amounts = [
            2.675,
            -0.005,
            1e15 + 0.125,
            1e16,
            100.0,
            float("nan"),
            float("inf"),
            None,
        ]
        months = [
            date(2025, 12, 1),
            date(2026, 3, 1),
            date(2026, 5, 1),
            date(2026, 9, 1),
        ]
        return {
            "course_orders": self.with_copies([self.order() for _ in range(700)]),
            "user_connections": self.with_copies([self.visit() for _ in range(1000)]),
            "order_changes": self.with_copies(self.numbered(self.change, 400)),
            "order_csv_lines": self.files([*SALE_SCHEMA, "created_at"], self.order),
            "connection_csv_lines": self.files(list(VISIT_SCHEMA), self.visit),
            "sale_messages": self.numbered(self.message, 600),
            "activity_log": self.numbered(self.action, 700),
            "activity_inbox": self.numbered(self.action, 100),
            "course_catalog": [
                (course, f"/c/{course}", self.money()) for course in CATALOG_COURSES
            ],
            "revenue_targets": [
                (course, month.year, month.month, self.money())
                for course in CATALOG_COURSES
                for month in months
            ],
            "orders": [
                self.foreign_order(key, amount)
                for key, amount in enumerate(amounts * 3)
            ],
        }


def write_table(path: Path, table_name: str, rows: list[tuple]) -> None:
    schema = TABLE_SCHEMAS[table_name]
    records = [dict(zip(schema, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, pa.schema(schema)), path)


def write_tables(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every raw table to `folder` as Parquet. Tables missing from `tables` are written empty."""
    for table_name in TABLE_SCHEMAS:
        write_table(
            folder / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(folder)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    return _EdgeCaseGenerator(seed).tables()
