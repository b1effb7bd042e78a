"""Matching rules for publishers' sheet names, headers, columns and month formats.

Keywords are matched as substrings of lower-cased text, and the first matching rule wins.
"""

from __future__ import annotations

from dataclasses import dataclass

from paytally.functions.text import KeywordMatcher, has, has_any
from paytally.operators.headers import HeaderRules
from paytally.schemas import (
    FLOW_METRICS,
    MONTHLY_METRICS,
    QUALITY_METRICS,
    TOTAL_METRICS,
)

# Month formats accepted for each source, in order of preference.
YEARLY_FORMATS = (
    "April-2023",
    "Apr-2023",
    "April 2023",
    "Apr 2023",
    "April-23",
    "Apr-23",
    "04/2023",
    "2023-04",
)
MONTHLY_SHEET_FORMATS = ("Apr-23", "April 2023")
FLOW_SHEET_FORMATS = ("Apr-23",)
REPORT_FORMATS = ("Apr-23", "April 2023")
FEED_FORMATS = ("Apr-23", "April 2023", "2023-04", "04/2023", "Apr 2023", "28-04-2023")

# A format is inferred for a yearly file only if it parses more than this percentage of its labels.
FORMAT_MATCH_THRESHOLD_PCT = 70

# Shorter values in a bank quality table are serial numbers or dashes, not names.
MIN_NAME_LENGTH = 3


@dataclass(frozen=True)
class SheetProfile:
    """Rules for locating one type of table in a workbook.

    Attributes:
        role: The file role to search, or None for all files.
        sheet: Sheet name matcher. The first matching sheet is read.
        else_first_sheet: Whether to fall back to the first sheet when no name matches.
        header: Header matcher. The header is the first matching row with at least two non-blank
            cells, which excludes single-cell titles. None selects the first row.
        key_column: The column required for the table to be valid.
    """

    name: str
    role: str | None
    sheet: KeywordMatcher | None
    else_first_sheet: bool
    header: KeywordMatcher | None
    key_column: str
    columns: HeaderRules


_BANK_NAME_RULES = (
    ("bank_name", has("bank", "name")),
    ("bank_name", KeywordMatcher(exactly="bank")),
)

YEARLY = SheetProfile(
    name="yearly",
    role="yearly",
    sheet=None,
    else_first_sheet=True,
    header=None,
    key_column="month",
    columns=HeaderRules(
        (
            ("month", has("month")),
            ("banks_live", has("bank")),
            ("volume_mn", has("volume")),
            ("value_cr", has("value")),
        ),
        TOTAL_METRICS,
    ),
)

BANK_QUALITY = SheetProfile(
    name="bank_quality",
    role="bank",
    sheet=has_any("member", "bank", "remitter", "beneficiary", "performance"),
    else_first_sheet=True,
    header=has("bank", "volume"),
    key_column="bank_name",
    columns=HeaderRules(
        (
            *_BANK_NAME_RULES,
            ("volume_mn", has("volume")),
            ("approved_pct", has("approved")),
            ("bd_pct", has_any("bd", "business decline")),
            ("td_pct", has_any("td", "technical decline")),
            ("reversal_count_mn", has("reversal", "count")),
            ("reversal_success_pct", has("reversal", "success")),
        ),
        QUALITY_METRICS,
        symbols="%",
    ),
)

MONTHLY_SHEET = SheetProfile(
    name="monthly",
    role="combined",
    sheet=has_any("month", "statistics"),
    else_first_sheet=False,
    header=has_any("month", "volume", "transaction", "value"),
    key_column="month",
    columns=HeaderRules(
        (
            ("month", has("month")),
            ("banks_live", has("bank", "live")),
            # P2P and P2M rules must precede the broader rules for totals, which would also match.
            ("p2p_vol_mn", has("p2p", "volume")),
            ("p2p_val_cr", has("p2p", "value")),
            ("p2m_vol_mn", has("p2m", "volume")),
            ("p2m_val_cr", has("p2m", "value")),
            ("volume_mn", has("volume")),
            ("volume_mn", has("transaction", none_of=("value",))),
            ("value_cr", has_any("value", "amount")),
        ),
        MONTHLY_METRICS,
    ),
)

BANK_FLOWS = SheetProfile(
    name="bank_flows",
    role="combined",
    sheet=has_any("bank", "performance", "remitter", "beneficiary"),
    else_first_sheet=False,
    header=has("bank", any_of=("remitter", "beneficiary")),
    key_column="bank_name",
    columns=HeaderRules(
        (
            *_BANK_NAME_RULES,
            ("month", has("month")),
            ("remitter_vol", has("remitter", "vol")),
            ("remitter_val_cr", has("remitter", "val")),
            ("beneficiary_vol", has("beneficiary", "vol")),
            ("ben_val_cr", has("beneficiary", "val")),
        ),
        FLOW_METRICS,
    ),
)

SHEET_PROFILES = (YEARLY, BANK_QUALITY, MONTHLY_SHEET, BANK_FLOWS)

REPORT_TABLE = HeaderRules(
    (
        ("month", has("month")),
        ("banks_live", has("bank", "live")),
        ("volume_mn", has_any("volume", "no. of")),
        ("value_cr", has_any("value", "amount")),
    ),
    TOTAL_METRICS,
)

FEED = HeaderRules(
    (
        ("month", has_any("month", "date")),
        ("banks_live", has("bank", any_of=("live", "count", "number"))),
        (
            "volume_mn",
            has(any_of=("volume", "no.", "count"), none_of=("value", "bank")),
        ),
        ("value_cr", has_any("value", "amount", "crore")),
    ),
    TOTAL_METRICS,
    symbols="₹",
)
