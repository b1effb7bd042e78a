"""Input table schemas and column groups shared across jobs.

``_mn`` is millions, ``_cr`` is crore (10^7) rupees and ``_pct`` is on a 0-100 scale. ``bd`` and
``td`` are business and technical declines.
"""

from __future__ import annotations

from collections.abc import Mapping

Columns = Mapping[str, str]

FILE_KEY = ("network_id", "path")
MONTH_KEY = ("network_id", "month")
REPORT_KEY = ("network_id", "report_month")
NETWORK_BANK_KEY = ("network_id", "bank_name")
QUALITY_KEY = ("network_id", "report_month", "bank_name")
FLOW_KEY = ("network_id", "month", "bank_name")

ARRIVAL_ORDER = ("received_at", "row_id")
SHEET_ORDER = ("path", "row_idx")

TOTAL_METRICS = {"banks_live": "int", "volume_mn": "double", "value_cr": "double"}
SPLITS = {"P2P": ("p2p_vol_mn", "p2p_val_cr"), "P2M": ("p2m_vol_mn", "p2m_val_cr")}
SPLIT_METRICS = {metric: "double" for metrics in SPLITS.values() for metric in metrics}
MONTHLY_METRICS = {**TOTAL_METRICS, **SPLIT_METRICS}
QUALITY_METRICS = {
    "volume_mn": "double",
    "approved_pct": "double",
    "bd_pct": "double",
    "td_pct": "double",
    "reversal_count_mn": "double",
    "reversal_success_pct": "double",
}
FLOW_METRICS = {
    "remitter_vol": "double",
    "beneficiary_vol": "double",
    "remitter_val_cr": "double",
    "ben_val_cr": "double",
}

_FILE_COLUMNS = {"network_id": "bigint", "path": "string"}
_DELIVERY_COLUMNS = {
    "row_id": "bigint",
    "network_id": "bigint",
    "received_at": "timestamp",
}

INPUT_SCHEMAS: Mapping[str, Columns] = {
    "workbook_files": {
        **_FILE_COLUMNS,
        "modified_at": "timestamp",
        "content": "binary",
    },
    "sheet_rows": {
        **_FILE_COLUMNS,
        "sheet_idx": "int",
        "sheet_name": "string",
        "row_idx": "int",
        "cells": "array<string>",
        "error": "string",
    },
    "report_pages": {
        **_FILE_COLUMNS,
        "page_no": "int",
        "text": "string",
        "tables": "array<array<array<string>>>",
    },
    "feed_files": {
        **_FILE_COLUMNS,
        "is_primary": "boolean",
        "fetched_at": "timestamp",
        "content": "string",
    },
    "monthly_figures": {**_DELIVERY_COLUMNS, "month": "date", **MONTHLY_METRICS},
    "bank_quality": {
        **_DELIVERY_COLUMNS,
        "report_month": "date",
        "bank_name": "string",
        **QUALITY_METRICS,
    },
    "bank_flows": {
        **_DELIVERY_COLUMNS,
        "month": "date",
        "bank_name": "string",
        **FLOW_METRICS,
    },
    "go_live": {
        "network_id": "bigint",
        "country": "string",
        "go_live_date": "date",
        "status": "string",
    },
    "known_banks": {"bank_name": "string", "bank_type": "string"},
    "stored_banks": {"bank_id": "bigint", "bank_name": "string"},
    "bank_labels": {
        "label_id": "bigint",
        "bank_name": "string",
        "bank_type": "string",
        "labelled_on": "date",
    },
}


def to_ddl(columns: Columns) -> str:
    """Convert a mapping of column names to data types into a Spark DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
