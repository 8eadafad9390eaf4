"""Generate random input tables with many edge cases. All data, including the malformed CSV text, is synthetic."""

from __future__ import annotations

import random
from datetime import UTC, datetime, timedelta
from decimal import Decimal

from churnhouse import schema
from tests.rows import download_row, file_rows, history_row, raw_row, staged_row

SKEWED_CUSTOMER_ID = "AAA-0000000"
MISSING_VALUES = [None, "", "NA", "null", "#N/A N/A", "-1.#IND", "<NA>"]
FLAG_CHOICES = ["Yes", "No"], [
    "yes",
    "Yes ",
    "No phone service",
    "No internet service",
    "1",
]
SERVICE_CHOICES = ["Yes", "No", "No internet service"], [
    "No phone service",
    "Trial",
    "yes",
    "included for twenty-one",
]

# Maps each raw column to (typical values, edge-case values).
CHOICES_BY_COLUMN = {
    "gender": (
        ["Male", "Female"],
        ["fEMALE", "non-binary", " male", "MÄNNLICH", "won't say at all", "  "],
    ),
    "seniorcitizen": (
        ["0", "1"],
        ["1.0", " 1", "-0", "10e-1", "2", "0.5", "Yes", "1d"],
    ),
    "partner": FLAG_CHOICES,
    "dependents": FLAG_CHOICES,
    "tenure": (
        ["0", "1", "12", "13", "36", "37", "70", "100"],
        [
            "101",
            "-3",
            "-0.5",
            "12.9",
            " 24 ",
            "+7",
            "1e1",
            ".5",
            "3.",
            "1d",
            "inf",
            "2147483647",
            "2147483648",
            "7\t",
        ],
    ),
    "phoneservice": FLAG_CHOICES,
    "multiplelines": (["Yes", "No", "No phone service"], ["No internet service", "no"]),
    "internetservice": (
        ["Fiber", "Copper", "No"],
        ["fiber", "Fiber ", "NO", "A+B", "Fiber to the shared building"],
    ),
    **{schema.RAW_NAME_BY_COLUMN[name]: SERVICE_CHOICES for name in schema.ADD_ONS},
    "contract": (
        ["Monthly", "Annual"],
        ["monthly", " Annual", "Two  year", "two year", "😀", "￮"],
    ),
    "paperlessbilling": FLAG_CHOICES,
    "paymentmethod": (
        ["Card", "Cash", "Invoice, net 30"],
        ['Voucher "Plus"', "Prélèvement", "x" * 60, "a\\b", '"'],
    ),
    "monthlycharges": (
        ["20.00", "49.99", "50.00", "80.01", "0"],
        [
            "-5.00",
            "1.005",
            "-0.004",
            "7.5e1",
            "free",
            "59,90",
            "４５.００",
            "99999999.994",
            "99999999.995",
            " 44.10 ",
        ],
    ),
    "totalcharges": (
        ["0.00", "100.00", "600.05", "2880.36", " "],
        [
            "-24.00",
            "-310.555",
            "1.2E3",
            "  ",
            "abc",
            "Infinity",
            "9999999999.99",
            "99999999999999",
        ],
    ),
    "churn": (["No", "No", "Yes"], ["yes", "Yes ", "True", "No internet service"]),
}


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all five input tables. One skewed customer ID accounts for about a third of the raw rows."""
    rng = random.Random(seed)
    row_ids = rng.sample(range(-50, 5_000), 400)
    return {
        "downloads": [
            download_row(1, 1),
            download_row(2, 2, "pâté/ü ☃"),
            download_row(3, 2),
            download_row(4, 3, ""),
        ],
        "landing_lines": _generate_landing_lines(rng),
        "raw_customers": [
            raw_row(
                row_id, source_file=rng.choice("abc"), **_generate_raw_values(rng, 250)
            )
            for row_id in row_ids
        ],
        "staged_customers": _generate_staged_customers(rng),
        "bronze_history": _generate_history(rng),
    }


def _sample_value(
    rng: random.Random, typical_values: list[str], edge_cases: list[str]
) -> str | None:
    return rng.choice(
        rng.choices([typical_values, edge_cases, MISSING_VALUES], [80, 15, 5])[0]
    )


def _generate_raw_values(
    rng: random.Random, num_customers: int
) -> dict[str, str | None]:
    typical_ids = [
        SKEWED_CUSTOMER_ID,
        f"C{rng.randrange(num_customers)}",
        f"C{rng.randrange(num_customers)}",
    ]
    customerid = _sample_value(
        rng, typical_ids, [SKEWED_CUSTOMER_ID, "c1", "C1 ", " ", "çà😀", "L" * 51]
    )
    return {
        "customerid": customerid,
        **{
            name: _sample_value(rng, *choices)
            for name, choices in CHOICES_BY_COLUMN.items()
        },
    }


def _generate_staged_customers(rng: random.Random) -> list[dict]:
    def sample_text(name: str) -> str | None:
        value = _sample_value(rng, *CHOICES_BY_COLUMN[schema.RAW_NAME_BY_COLUMN[name]])
        return "No" if value == "No internet service" else value

    def sample_amount(*edge_cases: str) -> Decimal:
        preset_amount = Decimal(rng.choice(["50.00"] * 20 + [*edge_cases]))
        return rng.choice(
            [Decimal(0), Decimal(rng.randrange(9_000)) / 100, preset_amount]
        )

    flag_columns = [
        name
        for name in schema.DETAIL_NAMES
        if schema.SILVER_CUSTOMERS[name].dataType == schema.FLAG
    ]
    return [
        staged_row(
            customer_id,
            **{
                name: sample_text(name)
                for name in schema.ATTRIBUTES
                if name not in flag_columns
            },
            **{
                name: rng.choices([True, False, None], [35, 60, 5])[0]
                for name in flag_columns
            },
            tenure=rng.choice(
                [0, 1, 2, 12, 13, 36, 37, 50, 100] * 5 + [101, 240, -2, 2**31 - 1]
            ),
            monthly_charges=sample_amount("-1.50", "900.00", "99999999.99"),
            total_charges=sample_amount("-402.75", "9999999999.99", "-9999999999.99"),
        )
        for customer_id in [
            None,
            SKEWED_CUSTOMER_ID,
            "NA",
            "",
            "C1 ",
            *(f"C{number}" for number in range(30, 400)),
        ]
    ]


def _generate_history(rng: random.Random) -> list[dict]:
    """Generate snapshots with gaps, late-arriving rows and duplicates. Months 1 and 6 have only missing customer IDs."""
    rows = []
    for row_id in rng.sample(range(10_000), 900):
        month_no = rng.choice([1, 2, 3, 4, 6, 7, 8, 9, 10])
        delay = timedelta(
            days=rng.choice([0] * 6 + [2, 3, 20, 45]),
            minutes=rng.choice([0, 59, 60, 1439]),
        )
        values = _generate_raw_values(rng, 40) | (
            {"customerid": rng.choice(MISSING_VALUES)} if month_no in (1, 6) else {}
        )
        landed_at = datetime(2024, month_no, 1, tzinfo=UTC) + delay
        rows.append(
            history_row(
                row_id,
                month_no,
                landed_at=landed_at,
                source_file=rng.choice("ab"),
                **values,
            )
        )
    return rows + rng.choices(rows, k=60)


def _generate_landing_lines(rng: random.Random) -> list[dict]:
    def format_csv_line(fields: list[str | None]) -> str:
        def quote_field(field: str) -> str:
            should_quote = "," in field or '"' in field or rng.random() < 0.03
            return '"' + field.replace('"', '""') + '"' if should_quote else field

        return ",".join(quote_field(field or "") for field in fields)

    def maybe_corrupt_line(line: str) -> str:
        line_with_bom = "\N{BYTE ORDER MARK}" + line
        corrupt_lines = [
            "",
            "   ",
            "\r",
            line + ",extra",
            line + '"',
            line[:25],
            line_with_bom,
            line + "\r",
            ",",
        ]
        return rng.choice(corrupt_lines) if rng.random() < 0.25 else line

    def generate_csv_lines(columns: list[str], num_records: int) -> list[str]:
        rows = [_generate_raw_values(rng, 60) for _ in range(num_records)]
        return [
            format_csv_line(columns),
            *(
                maybe_corrupt_line(
                    format_csv_line([row.get(name.lower(), "7") for name in columns])
                )
                for row in rows
            ),
        ]

    columns = list(schema.HEADER_NAMES)
    files = {
        (1, "a.csv"): generate_csv_lines(columns, 30),
        (2, "a.csv"): generate_csv_lines(columns, 30),
        (3, "B ü+%20.csv"): [
            "",
            " \r",
            *generate_csv_lines(rng.sample(columns, 21), 60),
            format_csv_line(columns),
        ],
        (3, "a.csv"): [
            line + "\r"
            for line in generate_csv_lines([*columns, "region", "", "tenure"], 60)
        ],
        (3, "lacking.csv"): generate_csv_lines(["CustomerId", *columns[1:-1]], 20),
        (3, "upper.CSV"): generate_csv_lines(columns, 5),
        (4, "header_only.csv"): ["\N{BYTE ORDER MARK}" + format_csv_line(columns)],
        (4, "blank.csv"): ["", "  "],
        (4, "broken_header.csv"): ['"customerID,gender', "C1,Male"],
        (4, "a.csv.tmp"): generate_csv_lines(columns, 5),
        (9, "unknown_download.csv"): generate_csv_lines(columns, 10),
    }
    rows = [
        row
        for (download_id, name), lines in files.items()
        for row in file_rows(download_id, name, *lines)
    ]
    renumbered_rows = [row | {"line_no": 7 * row["line_no"] - 20} for row in rows]
    return rng.sample(renumbered_rows, len(renumbered_rows))
