"""Synthetic input tables covering edge cases. Many values are deliberately corrupted.

Keys are duplicated, null or at the limits of their range; sequence numbers are sparse and out of
file order; amounts, timestamps and JSON are padded, malformed or barely valid.
"""

import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from martwright.plans.rules import RULE_TYPES
from martwright.sources.layouts import AMOUNT, ID, INT, LAYOUTS, TEXT, TIME, Layout
from tests.samples import make_export_line, make_product_form

_EDGE_CASE_VALUES = {
    ID: [None, None, 0, -1, -70_000, 70_000, 2**63 - 1, -(2**63)],
    INT: [None, -3, 2, 2**31 - 1, -(2**31)],
    TEXT: [
        None,
        "",
        " ",
        "\u00a0pad\u2003",
        "black 17",
        'a "b", c',
        "\U0001f3d5" * 11,
        "x" * 201,
    ],
    AMOUNT: [
        *(
            None,
            "",
            ".0000",
            "-3",
            " 7.25\r",
            "\u00a01e2\u3000",
            "1E-2",
            "+4.",
            "0.00005",
            "007",
        ),
        *(
            "99999999999999.9999",
            "-99999999999999.9999",
            "99999999999999.99995",
            "1e15",
            ".",
        ),
        *(
            "n/a",
            "1,299.00",
            "$45.00",
            "12abc",
            "\u0661\u0662",
            "NaN",
            "1d",
            "\x1f5",
            "1 2",
        ),
    ],
    TIME: [
        *(
            None,
            "",
            "2024-06-01 00:00:00",
            "2024-06-01 00:00:00.001",
            "2024-01-01",
            "1970-01-01",
        ),
        *(
            " 2024-12-31 23:59:59.999\r",
            "\u20032025-01-01",
            "2024-03-10 02:30:00",
            "9999-12-31",
        ),
        *(
            "1582-10-10",
            "2023-02-30",
            "31/12/2023",
            "2024-1-5",
            "2024-01-05T10:00:00",
            "2024",
        ),
        *(
            "2024-01-05 24:00:00",
            "2024-01-05 10:00",
            "2024-01-05 10:00:00.5",
            "0000-01-01",
        ),
    ],
}
_COLORS = [
    *(
        "Black",
        " BLACK\u00a0",
        "black",
        "silver",
        "Silver",
        "silver/BLACK",
        "dark  blue",
    ),
    *("na", "NA ", "n/a", "", None, "écru", "ÉCRU", "o'neil 3xl"),
]
_NAMES = [
    "Tarn Flask Black, 750",
    " Tarn Flask Black, 750 ",
    "tarn flask black, 750",
    "Rope",
]
_ACTIONS = ["ADD", "ADD", "EDIT", "EDIT", "EDIT", "DELETE", "DELETE", "add", "MERGE"]


def tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    generator = _EdgeCaseGenerator(seed)
    row_counts = {
        "product": 60,
        "customer": 120,
        "order_header": 150,
        "order_detail": 600,
    }
    source_tables = {
        f"src_{name}": generator.numbered(
            [generator.record(layout) for _ in range(row_counts[name])]
        )
        for name, layout in LAYOUTS.items()
    }
    return source_tables | {
        "landing_lines": generator.numbered(
            [generator.landed_line() for _ in range(400)]
        ),
        "product_snapshot": [
            generator.published_product(n) for n in (-1, *range(5, 45))
        ],
        "product_requests": generator.with_copies(
            [generator.product_request(n) for n in range(300)]
        ),
        "customer_requests": generator.with_copies(
            [generator.customer_request(n) for n in range(300)]
        ),
        "audit_log": generator.numbered(
            [generator.audit_entry() for _ in range(200)], "entry_no"
        ),
        "run_history": generator.with_copies(
            [generator.past_run(n) for n in range(60)]
        ),
        "run_log": generator.numbered([generator.log_line() for _ in range(200)]),
        "quality_rules": [generator.rule(n) for n in range(60)],
    }


class _EdgeCaseGenerator(Random):
    def mostly(self, typical_value, edge_cases):
        return self.choice(edge_cases) if self.random() < 0.2 else typical_value

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 10)
        return self.sample(rows, len(rows))

    def numbered(self, rows: list[dict], column: str = "line_no") -> list[dict]:
        rows = self.with_copies(rows)
        positions = [2**62, *self.sample(range(-50, 10 * len(rows)), len(rows) - 1)]
        return [{column: position, **row} for position, row in zip(positions, rows)]

    def moment(self) -> datetime:
        """Return a timestamp drawn from a small set, so that ties are common."""
        offset = timedelta(
            days=self.randrange(8), microseconds=self.choice([0, 0, 1, 250_000])
        )
        return datetime(2024, 12, 28) + offset

    def field(self, name: str, field_type: str):
        if name == "color":
            return self.choice(_COLORS)
        typical_values = {
            ID: self.randint(1, 90 if name == "sales_order_id" else 30),
            INT: self.randint(0, 1),
            TEXT: (
                self.choice(_NAMES) if name == "name" else f"ac-{self.randrange(200)}"
            ),
            AMOUNT: f"{self.randrange(40) / 4:.2f}",
            TIME: str(date(2022, 1, 1) + timedelta(days=self.randrange(1270))),
        }
        return self.mostly(typical_values[field_type], _EDGE_CASE_VALUES[field_type])

    def record(self, layout: Layout) -> dict:
        return {
            name: self.field(name, field_type)
            for name, field_type in layout.fields.items()
        }

    def landed_line(self) -> dict:
        source = self.choice([*LAYOUTS, "order_detail", "order_detail"])
        line = make_export_line(LAYOUTS[source], **self.record(LAYOUTS[source]))
        malformed_lines = [
            "",
            " ",
            line + "\t",
            f" {line}",
            f"x{line}",
            f'"{line}',
            line[:1],
            line[:20],
        ]
        drop_date = date(2025, 7, 7) + timedelta(
            weeks=self.choice([0, 0, 1, 1, 2, self.randrange(30)])
        )
        return {
            "drop_date": drop_date,
            "source_name": self.mostly(source, ["shipment", source, source, source]),
            "file_name": f"{drop_date}/{source} #{self.randrange(2)}=%.tsv",
            "line": self.mostly(line, malformed_lines),
        }

    def published_product(self, product_id: int) -> dict:
        return {
            "product_id": product_id,
            "name": self.choice([*_NAMES, ""]),
            "product_number": "P-1",
            "color": self.choice(_COLORS),
            "standard_cost": self.choice([None, Decimal("2.5")]),
            "list_price": self.choice([None, Decimal(5)]),
            "modified_date": self.choice([datetime(2023, 5, 1), datetime(2024, 1, 1)]),
        }

    def request(self, index: int, id_column: str) -> dict:
        """Generate common request fields, mostly for a few IDs. IDs above 30 have no orders."""
        return {
            "request_id": index - 5,
            "submitted_at": self.moment(),
            "action": self.choice(_ACTIONS),
            id_column: self.mostly(self.randint(26, 35), _EDGE_CASE_VALUES[ID]),
        }

    def product_request(self, index: int) -> dict:
        form = make_product_form(
            "ADD",
            None,
            name=f" Lamp {index} ",
            list_price=str(index),
            color=self.choice([None, None, *_COLORS[:3], " "]),
            weight=self.choice([None, None, "", "1.5", "2e1"]),
            days_to_manufacture=self.choice([None, " ", "+3", "3000000000"]),
        )
        if self.random() < 0.3:
            form[self.choice(list(form))] = self.choice(_EDGE_CASE_VALUES[AMOUNT])
        return form | self.request(index, "product_id")

    def customer_request(self, index: int) -> dict:
        return self.record(LAYOUTS["customer"]) | self.request(index, "customer_id")

    def json_record(self) -> str | None:
        field_types = {
            "name": TEXT,
            "color": TEXT,
            "list_price": AMOUNT,
            "modified_date": TIME,
        }
        payload = {
            name: self.field(name, field_types[name])
            for name in self.sample(list(field_types), 3)
        }
        text = json.dumps(payload, ensure_ascii=self.random() < 0.5)
        invalid_payloads = [
            None,
            "",
            "null",
            "{}",
            text[:-1],
            f"{text} x",
            text * 2,
            f"[{text}]",
        ]
        return self.mostly(text, [*invalid_payloads, "{'name': 'Rope'}", f" {text}\n"])

    def audit_entry(self) -> dict:
        return {
            "logged_at": self.moment(),
            "action": self.choice(_ACTIONS),
            "entity": self.mostly("Product", ["Customer", "Run"]),
            "record_id": self.choice(["1", "1", "1", "2", " 2", "", None]),
            "old_value": self.json_record(),
            "new_value": self.json_record(),
            "run_id": self.choice(["A1", None]),
            "status": self.mostly("SUCCESS", ["FAILED", None]),
        }

    def past_run(self, index: int) -> dict:
        count_columns = (
            "product_records",
            "customer_records",
            "header_records",
            "detail_records",
        )
        return {
            "run_id": f"R{index // 2}",
            "start_time": datetime(
                2024, 3, 10, 2, index % 2 + self.randrange(0, 20, 2)
            ),
            "status": self.choice(["SUCCESS", "SUCCESS", "FAILED", "success"]),
            "duration_sec": self.choice([None, 0.0, 1.5, 12.25]),
            **{
                name: self.choice([None, 0, -4, 5, 10, 11, 100, 2**63 - 1])
                for name in count_columns
            },
            **{
                name: self.choice(_EDGE_CASE_VALUES[INT])
                for name in ("dq_passed", "dq_warnings", "dq_errors")
            },
            "dq_status": self.choice([None, "PASS", "FAIL"]),
            "stages_completed": self.choice(
                [None, [], ["a"], ["a", None], ["a", "b"], ["none"]]
            ),
        }

    def log_line(self) -> dict:
        run_label = f"Run ID: {self.mostly(f'R{self.randrange(25)}', ['', 'abc', ' R1 Run ID: R2'])}"
        outcome = self.choice(
            ["SUCCESS  Duration: 12.3s", "FAILED  Duration: 4s", "? Duration: ?"]
        )
        message = self.choice(
            [
                f"PIPELINE START | {run_label}",
                f"{run_label}  Status: {outcome}",
                "working",
            ]
        )
        timestamp = self.mostly(
            f"2023-03-1{self.randrange(4)} 02:30:00", ["2023-02-30 10:00:00", "now"]
        )
        level = self.choice(
            ["INFO    ", "WARNING ", "ERROR   ", "ERROR", "info", " INFO"]
        )
        line = f"[{timestamp}] [{level}] [mart] {message}"
        return {"line": self.mostly(line, ["", message, f" {line}", line[:25]])}

    def rule(self, index: int) -> dict:
        source = self.choice(list(LAYOUTS))
        column = self.choice(list(LAYOUTS[source].fields))
        return {
            "rule_id": f"rule {index}",
            "rule_set": self.choice(["default", "custom"]),
            "source_name": self.mostly(source, ["shipment", "Product", source, source]),
            "rule_type": self.choice([*RULE_TYPES, "FRESHNESS_MAX"]),
            "column_name": self.mostly(column, [None, "line_no", "ROWGUID", "a`b.c"]),
            "threshold": self.choice([0.0, 0.05, 0.5, 1.0, 100.0]),
            "severity": self.choice(["ERROR", "WARNING", "INFO"]),
        }
