"""Generate small input tables with edge cases and malformed data. All values are synthetic."""

from __future__ import annotations

import csv
import io
from datetime import date
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from paytally.schemas import INPUT_SCHEMAS, to_ddl
from tests.support import (
    EM_SPACE,
    INF,
    NAN,
    NO_BREAK_SPACE,
    create_arrow_table,
    make_timestamp,
    month_range,
)

BANK_NAMES = [
    *(None, "", " ", "-", "ab", "Total", "(.)", "The Ltd", "Alpha Bank", "alpha bank"),
    *(
        f"{EM_SPACE}Alpha Bank\n",
        "The Alpha Bank Ltd.",
        "Alpha Bnk",
        'Bêta, "Gramin"\nBank',
    ),
    *(
        "Zuco Co-op",
        "State Bank of Ωmega",
        "\N{GOTHIC LETTER AHSA}b",
        "\N{GOTHIC LETTER AHSA} SFB",
    ),
    "\N{FULLWIDTH LATIN CAPITAL LETTER Z} Payments Bank",
]
METRIC_VALUES = [
    *(None, NAN, INF, -INF),
    *(0.0, 0.1, 0.2, -0.3, 1.0, 1.005, 1.25, 2.5, 8.0, 40.0, 98.95, 101.0),
]
NUMERIC_STRINGS = [
    *(
        None,
        "",
        "-",
        "NaN",
        "inf",
        "12d",
        "(5)",
        "0x10",
        "1e999",
        "1 2",
        "١٢",
        "12",
        "-12.7",
        "5.",
    ),
    *(
        ".5",
        "+1.5E2",
        "12,34,567.8",
        f"{NO_BREAK_SPACE}7\t",
        "91.18%",
        "₹ 1,200",
        "3000000000",
    ),
]
MONTH_LABELS = [
    *(
        None,
        "",
        " ",
        "Total",
        "Sept-23",
        "Apr  2023",
        "13/2023",
        "31-04-2023",
        "2023-02-30",
    ),
    *("Apr-68", "Apr-69", "May-23", "MAY-2023", "may 2023", "2023-04-28"),
    f" Jun-23{NO_BREAK_SPACE}",
]
MONTH_LABEL_FORMATS = [
    "%B-%Y",
    "%b-%Y",
    "%B %Y",
    "%b %Y",
    "%B-%y",
    "%m/%Y",
    "%Y-%m",
    "28-%m-%Y",
]
HEADERS = [
    *(
        None,
        "",
        "Notes",
        "Date",
        "Volume per month",
        " BANK ",
        "Banks live",
        "Number of banks",
    ),
    *(
        "Transactions",
        "Transaction value",
        "Amount",
        "Value (Cr)",
        "No. of payments",
        "P2P Volume",
    ),
    *("P2P value", "p2m volume", "P2M Value", "Approved %", "BD%", "Technical decline"),
    *(
        "Reversal count",
        "Reversal success",
        "Remitter Val",
        "Beneficiary Vol",
        "Beneficiary Val",
    ),
]
PATHS = [
    *(
        "a.xlsx",
        "B.xlsx",
        "é.xlsx",
        "c.XLSX",
        "ECOSYSTEM.xlsx",
        "old/a.xlsx",
        "bank/x/a.xlsx",
    ),
    *("bank/m_jan_2025.xlsx", "bank/M_01_2025.xls", "bank/m_all_2024_feb_2025.xlsx"),
    *(
        "bank/m_13_2025.xlsx",
        "bank/m_Feb_20250.xlsx",
        "combined/a.XLS",
        "combined/b.xlsx",
    ),
]
SHEET_NAMES = [
    None,
    "Cover",
    "Monthly",
    "Statistics",
    "Members",
    "Bank performance",
    "Remitter",
]
MONTHS = month_range("2023-02", 26)
EDGE_CASE_DATES = [None, date(2024, 2, 29), date(1969, 12, 31)]
NETWORKS = range(1, 7)


class _TableGenerator:
    def __init__(self, seed: int):
        self.random = Random(seed)
        self.pick = self.random.choice

    def mostly(self, default, edge_cases: list, edge_case_rate: float = 0.25):
        return (
            self.pick(edge_cases) if self.random.random() < edge_case_rate else default
        )

    def deliveries(self, table_name: str, count: int) -> list[dict]:
        rows = []
        for row_id in self.random.sample(range(-count, count), count):
            report_month = self.mostly(self.pick(MONTHS), EDGE_CASE_DATES, 0.1)
            row = {
                column: self.mostly(self.random.randrange(1, 250) / 100, METRIC_VALUES)
                for column, data_type in INPUT_SCHEMAS[table_name].items()
                if data_type == "double"
            }
            row |= {
                "row_id": row_id,
                "network_id": self.mostly(1, list(NETWORKS), 0.4),
                "received_at": make_timestamp(self.random.randrange(17) * 732),
                "month": report_month,
                "report_month": report_month,
                "bank_name": self.pick(BANK_NAMES),
                "banks_live": self.pick([None, 0, 7, 9]),
            }
            rows += [row] * self.mostly(1, [2, 3], 0.1)
        return rows

    def grid(self) -> list:
        default_header = ["Month", "Bank Name", "Volume", "Remitter Vol"]
        header = [self.mostly(label, HEADERS, 0.1) for label in default_header]
        header += self.random.sample(HEADERS, 4)
        header = self.mostly(header, [self.random.sample(header, len(header))])
        month_format = self.mostly("%b-%y", MONTH_LABEL_FORMATS, 0.5)
        noise_rate = self.pick([0, 0, 0.3])

        def generate_cell(column: str | None) -> str | None:
            if column in ("Month", "Date"):
                return self.mostly(
                    self.pick(MONTHS[:6]).strftime(month_format),
                    MONTH_LABELS,
                    noise_rate,
                )
            return self.pick(
                BANK_NAMES if column in ("Bank Name", " BANK ") else NUMERIC_STRINGS
            )

        data_rows = [
            list(map(generate_cell, header))
            for _ in range(self.pick([0, 3, 9, 10, 12]))
        ]
        title_rows = self.mostly(
            [], [[["Monthly bank volume", " "]], [None, []], [[None]]]
        )
        return [
            *title_rows,
            header,
            *(self.mostly(row, [None, [], row[:2]], 0.1) for row in data_rows),
        ]

    def sheet_rows(self) -> list[dict]:
        rows = []
        for network in NETWORKS:
            for path in PATHS:
                for sheet_idx, sheet_name in enumerate(
                    self.random.sample(SHEET_NAMES, 3), self.pick([0, 1])
                ):
                    sheet_fields = {
                        "network_id": network,
                        "path": path,
                        "sheet_idx": sheet_idx,
                    }
                    for row_idx, cells in enumerate(
                        self.grid(), self.pick([0, 2, 49_995])
                    ):
                        row = {"row_idx": row_idx, "cells": cells}
                        row["sheet_name"] = self.mostly(sheet_name, [None], 0.05)
                        row["error"] = self.mostly(None, ["broken"], 0.002)
                        rows.append(sheet_fields | row)
        return rows

    def report_pages(self) -> list[dict]:
        tokens = ["Apr-23", "May–2023", "Jun-123", "jul-23"]
        tokens += ["1,0", "2.", "3.5.1", ",", "99999999999"]
        return [
            {
                "network_id": network,
                "path": path,
                "page_no": page_no,
                "text": self.mostly(
                    "".join(
                        self.mostly("4", tokens, 0.6) + self.pick([" ", "\n", EM_SPACE])
                        for _ in range(60)
                    ),
                    [None, ""],
                ),
                "tables": self.pick(
                    [None, [], [], [None, []], [self.grid(), self.grid()]]
                ),
            }
            for network in NETWORKS
            for path in ("a.pdf", "B.pdf", "c.PDF")
            for page_no in (1, 2, 10)
        ]

    def feed_files(self) -> list[dict]:
        def generate_csv() -> str:
            buffer = io.StringIO()
            quoting = self.pick([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
            line_ending = self.pick(["\n", "\r\n", "\r"])
            writer = csv.writer(buffer, lineterminator=line_ending, quoting=quoting)
            writer.writerows(row or [] for row in self.grid())
            csv_text = buffer.getvalue()
            return self.mostly(
                csv_text, ["", "\N{BYTE ORDER MARK}" + csv_text, csv_text + '"cut']
            )

        return [
            {
                "network_id": network,
                "path": path,
                "is_primary": self.pick([True, True, False]),
                "fetched_at": make_timestamp(self.pick([0, 1])),
                "content": generate_csv(),
            }
            for network in range(1, 40)
            for path in ("a.csv", "B.csv", "c.csv")
        ]

    def go_live(self) -> list[dict]:
        return [
            {
                "network_id": self.pick(NETWORKS),
                "country": self.pick(
                    [None, " ", "Norland", " NORLAND", "Éstia", "éstia", "Sud"]
                ),
                "go_live_date": self.pick([None, *MONTHS[::9]]),
                "status": self.pick([None, "", "Live", "live\t", "Pilot"]),
            }
            for _ in range(60)
        ]


def write_tables(output_dir: Path, tables: dict[str, list]) -> str:
    """Write every input table to ``output_dir`` as Parquet. Omitted tables are written empty."""
    for name, columns in INPUT_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(to_ddl(columns), tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    generator = _TableGenerator(seed)
    complete_series = [
        {
            "row_id": 1000 + i,
            "network_id": 9,
            "received_at": make_timestamp(i),
            "month": month,
        }
        | {"volume_mn": 10.0 + i % 5}
        for i, month in enumerate(MONTHS)
    ]
    return {
        "monthly_figures": generator.deliveries("monthly_figures", 200)
        + complete_series,
        "bank_quality": generator.deliveries("bank_quality", 900),
        "bank_flows": generator.deliveries("bank_flows", 400),
        "sheet_rows": generator.sheet_rows(),
        "report_pages": generator.report_pages(),
        "feed_files": generator.feed_files(),
        "go_live": generator.go_live(),
        "known_banks": [("Alpha Bank", "PSU"), ("Zuco Co-op", "SFB")],
        "stored_banks": [
            (7, "Alpha Bank"),
            (3, " Total"),
            (40, "Gone Bank"),
            (9, "Alpha Bank"),
        ],
    }
