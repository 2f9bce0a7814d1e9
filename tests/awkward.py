"""Generate synthetic tables that cover the edge cases allowed by the table constraints.

The data includes hot keys, ties, nulls, orphaned foreign keys, empty strings, extreme numbers and dates,
records interleaved across files, and deliberately malformed text.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

from tests.helpers import write_rows
from tillbook.schema import CATEGORIES, FLAT_FIELDS, SEGMENTS, SHIP_MODES, TABLES
from tillbook.sources.tables import table_path

CUSTOMER_NAMES = [
    "Ada Ames",
    "ada  ames ",
    "Zoë Ames",
    "ZOË AMES",
    "Kim Bell",
    'O\'Neil, "Sam"',
    "李雷",
    "😀" * 50,
    "￿",
    "",
]
AMOUNTS = [
    None,
    *"0 0.0001 0.005 -0.005 10.001 10.004 100 100.0001 500 -25.5 999.995 5000".split(),
]
DATES = [
    "2015-12-31",
    "2016-01-01",
    "2016-02-29",
    "2016-12-31",
    "2017-01-01",
    "2017-07-05",
    "2017-10-03",
    "2017-12-02",
]
OUTLIER_DATES = ("1500-03-01", "2018-03-01", "9000-01-01")
INVALID_FIELD_VALUES = {
    "row_id": [
        None,
        " ",
        "1.0",
        "1e3",
        "9223372036854775808",
        "٧",
        "7\n",
        "\t7",
        "+",
        "9" * 60,
    ],
    "order_id": ["", "x" * 21],
    "order_date": [
        "2/30/2016",
        "3/9/16",
        "2016-01-01",
        "13/1/2016",
        "0/1/2016",
        "1/1/0000",
        "1/1/2016x",
        "2/29/1900",
    ],
    "ship_date": ["soon", "001/1/2016"],
    "ship_mode": ["Same Day ", "same day", "y" * 30],
    "customer_id": [None, "c" * 21],
    "customer_name": ["  ", "é" * 51],
    "segment": ["Retail", " Consumer"],
    "postal_code": ["12345678901"],
    "region_name": [None, "r" * 21],
    "product_name": ["", "p" * 5000],
    "category": ["Toys", "\t"],
    "sales": [
        "999999.99995",
        "-999999.99995",
        "1,204.50",
        ".",
        "1e2",
        "NaN",
        "1.2.3",
        "- 1",
        "9" * 50,
    ],
    "quantity": ["2.5", "2.", "2147483648", "-2147483649"],
    "discount": ["99.995", "20%"],
}


def write_edge_case_tables(
    table_dir: Path, seed: int, stray_days: tuple[str, ...] = OUTLIER_DATES
) -> str:
    table_dir.mkdir(exist_ok=True)
    for name, rows in _EdgeCaseGenerator(Random(seed), stray_days).all().items():
        write_rows(
            table_path(str(table_dir), name),
            TABLES[name],
            Random(seed).sample(rows, len(rows)),
        )
    return str(table_dir)


def write_empty_tables(table_dir: Path) -> str:
    table_dir.mkdir(exist_ok=True)
    for name, table in TABLES.items():
        write_rows(table_path(str(table_dir), name), table, [])
    return str(table_dir)


class _EdgeCaseGenerator:
    def __init__(self, rng: Random, stray_days: tuple[str, ...]):
        self.random, self.stray_days = rng, stray_days

    def all(self) -> dict[str, list[dict]]:
        lines = [self.line(row_id) for row_id in (-(2**63), 2**63 - 1, *range(-3, 500))]
        lines += [self.any(*lines[:9]) | {"row_id": 1000 + i} for i in range(40)]
        revised_lines = [
            row | self.any({}, {"sales": self.amount()}, self.line(row["row_id"]))
            for row in lines[::4]
        ]
        regions = {-2: "East", 1: "West", 3: "west", 9: ""}
        return {
            "regions": [
                {
                    "region_id": region_id,
                    "region_name": name,
                    "country": self.any("Canada", None),
                }
                for region_id, name in regions.items()
            ],
            "customers": [self.customer(f"CU-{i:09d}") for i in range(1, 31)]
            + [self.customer("")],
            "products": [self.product(f"PR-{i:09d}") for i in range(1, 21)]
            + [self.product("")],
            "sales_orders": lines,
            "sales_audit_log": [self.audit_entry(7 * i - 50) for i in range(150)],
            "order_snapshot": revised_lines
            + [self.line(row_id) for row_id in range(2000, 2030)],
            "order_extract": [self.flat_record(3 * i - 10) for i in range(400)],
            "csv_records": self.csv_records(),
            "order_changes": self.requests(300, self.line_request),
            "customer_changes": self.requests(
                150, lambda: self.customer(self.customer_id(45))
            ),
            "product_changes": self.requests(
                80, lambda: self.product(self.product_id(30))
            ),
        }

    def any(self, *values):
        return self.random.choice(values)

    def hot_or(self, hot_key, other_keys):
        return (
            hot_key if self.random.random() < 1 / 3 else self.random.choice(other_keys)
        )

    def customer_id(self, upper_bound: int = 26):
        return self.hot_or(
            "CU-000000001",
            [None, "", "CU-000000040", *(f"CU-{n:09d}" for n in range(2, upper_bound))],
        )

    def product_id(self, upper_bound: int = 17):
        return self.hot_or(
            "PR-000000001",
            [None, "", "PR-000000025", *(f"PR-{n:09d}" for n in range(2, upper_bound))],
        )

    def amount(self):
        return self.any(
            *AMOUNTS,
            self.any("999999.9999", "-999999.9999", "1"),
            self.random.randint(-9999, 99999) / 100,
        )

    def customer(self, customer_id) -> dict:
        return {
            "customer_id": customer_id,
            "customer_name": self.any(*CUSTOMER_NAMES),
            "segment": self.any(*SEGMENTS, *SEGMENTS, None, "Retail"),
            "city": self.any(
                "Reno", "Reno", "Troy", None, "", "x" * 50 + "  ", "x" * 51
            ),
            "state": self.any("Nevada", "Nevada", None),
            "postal_code": self.any("00100", None),
            "region_id": self.any(1, 1, 1, -2, -2, 3, 9, None, 77),
        }

    def product(self, product_id) -> dict:
        return {
            "product_id": product_id,
            "product_name": self.any(*CUSTOMER_NAMES),
            "category": self.any(
                "Technology", "Technology", *CATEGORIES, None, "technology"
            ),
            "sub_category": self.any("Phones", "Chairs", None),
        }

    def line(self, row_id) -> dict:
        order_date = date.fromisoformat(
            self.any(*DATES, *DATES, self.any(*self.stray_days))
        )
        return {
            "row_id": row_id,
            "order_id": self.hot_or(
                "SO-1", ["", "x" * 21, *(f"SO-{i}" for i in range(60))]
            ),
            "order_date": order_date,
            "ship_date": self.any(
                None, *(order_date + timedelta(days) for days in (-2, 0, 1, 1, 5, 400))
            ),
            "ship_mode": self.any(*SHIP_MODES, *SHIP_MODES, None, "Courier"),
            "customer_id": self.customer_id(),
            "product_id": self.product_id(),
            "sales": self.amount(),
            "quantity": self.any(None, -1, 0, 1, 3, 2**31 - 1),
            "discount": self.any(None, "0", "0.01", "0.2", "0.2", "1", "-0.5", "99.94"),
            "profit": self.amount(),
        }

    def line_request(self) -> dict:
        columns = ["sales", "quantity", "discount", "profit", "order_id", "Sales", None]
        subset = self.random.sample(columns, self.random.randint(0, 5))
        row = self.line(self.hot_or(7, [None, 2**63 - 1, *range(480, 520)]))
        return (
            row
            | {"set_columns": self.any(subset, subset, subset, None)}
            | self.any(*[{}] * 12, {"order_date": None})
        )

    def audit_entry(self, log_id: int) -> dict:
        amount_columns = ("old_sales", "new_sales", "old_profit", "new_profit")
        return {name: self.any(None, "0", "100", "500") for name in amount_columns} | {
            "log_id": log_id,
            "row_id": self.hot_or(7, [None, *range(470, 510)]),
            "changed_at": self.any(
                None,
                "2016-12-31 23:59:59.999999",
                "2017-01-01 00:00:00",
                "2017-06-01 12:00:00",
            ),
            "changed_by": self.any(None, "clerk"),
        }

    def requests(self, count: int, make_row) -> list[dict]:
        rows = []
        for i in range(count):
            changed_at = datetime(2018, 3, 11) + timedelta(
                minutes=self.random.randrange(0, 300, 15)
            )
            rows.append(
                make_row()
                | {
                    "change_id": 11 * i - 100,
                    "changed_at": changed_at,
                    "received_at": changed_at
                    + timedelta(seconds=self.any(-5, 1, 3600, 3600.000001, 200_000)),
                    "changed_by": self.any(None, "clerk", "Clerk", ""),
                    "op": self.any(
                        *["insert"] * 3, *["update"] * 4, "delete", "DELETE"
                    ),
                }
            )
        return rows + self.random.choices(rows, k=count // 10) + [rows[5]] * 30

    def flat_record(self, record_no: int) -> dict:
        file_number = self.hot_or(0, range(1, 8))
        row_id = self.hot_or(600, [*range(490, 640), 2**63 - 1, -(2**63)])
        row = {
            "record_no": record_no,
            "file_name": f"file {file_number}.csv",
            "row_id": self.any(f"{row_id}", f" {row_id:+} ", f"{row_id:040}"),
            "order_id": self.any("SO-1", "SO-2", " SO-2", "x" * 20 + "  "),
            "order_date": self.any(
                "1/1/2016", " 02/29/2016 ", "12/31/2016", "1/1/2017", "10/10/1582"
            ),
            "ship_date": self.any(None, "  ", "1/5/2017"),
            "ship_mode": self.any(*SHIP_MODES, None, " "),
            "customer_id": self.customer_id(70) or "NULL",
            "customer_name": self.any(*CUSTOMER_NAMES[:-1]),
            "segment": self.any(*SEGMENTS, ""),
            "city": self.any("Reno", "Troy\r\nEast", None),
            "state": self.any("Nevada", "A\\B", "#1"),
            "postal_code": self.any(
                None,
                f"{self.random.randrange(100):05}",
                f"{self.random.randrange(100):05}",
            ),
            "region_name": self.any("West", "West", "East", "WEST", "North", "\t"),
            "product_id": self.product_id(30) or "NULL",
            "category": self.any(*CATEGORIES, None),
            "sub_category": self.any("Phones", None),
            "product_name": self.any(*CUSTOMER_NAMES[:-1], '"', '14", black'),
            "sales": self.any(
                None,
                "0",
                "5.",
                ".2",
                "-0.00005",
                "0.00004" + "9" * 50,
                "999999.99994",
                " +12.34565 ",
            ),
            "quantity": self.any("", "+2", "-2147483648", "007"),
            "discount": self.any(None, ".2", "0.125", "-0.005", "0"),
            "profit": self.any("", "-3", "1.005", "-0"),
        }
        if file_number >= 5:
            for column in self.random.sample(
                sorted(INVALID_FIELD_VALUES), self.any(0, 1, 1, 3)
            ):
                row[column] = self.any(*INVALID_FIELD_VALUES[column])
        return row

    def csv_records(self) -> list[dict]:
        def encode_record(cells: list) -> bytes:
            texts = [cell or "" for cell in cells]
            quote_flags = [
                any(char in text for char in ',"\r\n') or self.any(True, False, False)
                for text in texts
            ]
            quoted = [
                '"' + text.replace('"', '""') + '"' if quote else text
                for text, quote in zip(texts, quote_flags)
            ]
            return ",".join(quoted).encode("latin-1", "replace")

        headers, rows = {}, []
        for i in range(150):
            record = self.flat_record(2 * i)
            file_name = record["file_name"]
            if file_name not in headers:
                columns = [
                    *self.random.sample(
                        [*FLAT_FIELDS, "Notes", ""], len(FLAT_FIELDS) + 2
                    ),
                    "Sales",
                ]
                headers[file_name] = [
                    "city" if (file_name, col) == ("file 4.csv", "City") else col
                    for col in columns
                ]
                rows.append(
                    {
                        "record_no": 2 * i - 1,
                        "file_name": file_name,
                        "raw_bytes": encode_record(headers[file_name]),
                    }
                )
            filler = 'a,"b"\n' * 500
            cells = [
                record[FLAT_FIELDS[col].name] if col in FLAT_FIELDS else filler
                for col in headers[file_name][:-1]
            ]
            trailing_cells = (
                self.any(["1"], ["1"], [], ["1", ""])
                if file_name == "file 3.csv"
                else self.any(["1"], [""])
            )
            rows.append(
                {
                    "record_no": 2 * i,
                    "file_name": file_name,
                    "raw_bytes": encode_record(cells + trailing_cells),
                }
            )
        return [*rows, {"record_no": 999, "file_name": "file 7.csv", "raw_bytes": b""}]
