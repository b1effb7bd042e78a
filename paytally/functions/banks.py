"""Bank name classification and normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paytally.functions.text import contains_any, first_match

# Keywords for each bank type, in order of precedence. SFB is a small finance bank, RRB a regional
# rural bank and PSU a public-sector bank.
TYPE_KEYWORDS = {
    "Payment Bank": ("payments bank", "payment bank"),
    "SFB": ("small finance", "sfb"),
    "RRB": ("gramin", "rrb", "rural regional"),
    "Co-op": ("co-operative", "cooperative", "co-op"),
    "PSU": (
        "state bank",
        "bank of baroda",
        "bank of india",
        "central bank",
        "punjab national",
        "union bank",
        "canara",
        "uco",
        "indian bank",
        "indian overseas",
        "maharashtra",
        "allahabad",
        "vijaya",
        "dena",
    ),
}
DEFAULT_TYPE = "Private"

# Exact names of large banks by type, used by default when a job is not given a list.
LARGE_BANKS = {
    "PSU": (
        "State Bank of India",
        "Bank of Baroda",
        "Punjab National Bank",
        "Union Bank of India",
        "Canara Bank",
        "IDBI Bank",
    ),
    "Private": (
        "HDFC Bank",
        "ICICI Bank",
        "Axis Bank",
        "Kotak Mahindra Bank",
        "Yes Bank",
        "IndusInd Bank",
    ),
    "Payment Bank": (
        "Paytm Payments Bank",
        "Airtel Payments Bank",
        "India Post Payments Bank",
        "Jio Payments Bank",
    ),
    "SFB": (
        "AU Small Finance Bank",
        "Equitas Small Finance Bank",
        "ESAF Small Finance Bank",
    ),
}


def type_by_keywords(name: Column | str) -> Column:
    """Return the first bank type with a keyword anywhere in the name, or ``DEFAULT_TYPE``."""
    lowercase_name = F.lower(name)
    return first_match(
        (contains_any(lowercase_name, keywords), bank_type)
        for bank_type, keywords in TYPE_KEYWORDS.items()
    ).otherwise(DEFAULT_TYPE)


def tokenise_name(name: Column | str) -> Column:
    """Split the name into lower-cased tokens of letters, combining marks and digits."""
    return F.regexp_extract_all(F.lower(name), F.lit(r"[\p{L}\p{M}\p{Nd}]+"), 0)


def name_key(name: Column | str) -> Column:
    """Lower-case the name and remove punctuation, a leading "the" and trailing legal suffixes."""
    normalised = F.regexp_replace(
        F.array_join(tokenise_name(name), " "), r"^the(?: |$)", ""
    )
    return F.regexp_replace(normalised, r"(?:(?:^| )(?:ltd|limited))++$", "")
