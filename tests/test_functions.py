"""Unit tests for column expressions, using literal inputs."""

import sys
from datetime import UTC, date, datetime
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql import functions as F

from paytally.functions import banks, calendar, months, numbers
from paytally.functions.guessing import guess_month
from paytally.functions.text import WHITE_SPACE, strip
from paytally.session import temporary_settings
from tests.support import (
    EM_SPACE,
    INF,
    NAN,
    NO_BREAK_SPACE,
    create_df,
    month,
    collect_rows,
)


@pytest.fixture
def check(spark):
    """Return a helper asserting that a function of column ``x`` maps ``cases`` keys to values."""

    def assert_cases(column_fn, cases: dict, data_type: str = "string"):
        input_df = create_df(spark, f"x {data_type}", [(value,) for value in cases])
        results = [
            result
            for (result,) in collect_rows(
                input_df.select(column_fn(F.col("x")).alias("y"))
            )
        ]
        assert dict(zip(cases, results)) == cases

    return assert_cases


def test_strip_removes_exactly_unicode_white_space(check):
    separators = "\x1c\x1d\x1e\x1f"
    spaces = {
        c
        for c in map(chr, range(sys.maxunicode))
        if c.isspace() and c not in separators
    }
    assert set(WHITE_SPACE) == spaces
    unchanged = ["a  b", "é", "\N{ZERO WIDTH SPACE}a", "a\x1f", "à", ""]
    padded = {f"{space}a b{space * 2}": "a b" for space in spaces}
    check(
        strip,
        {None: None, WHITE_SPACE: "", "a\n": "a"}
        | padded
        | dict(zip(unchanged, unchanged)),
    )


def test_parse_number(check):
    valid = {
        "14,07,676.12": 1407676.12,
        "5.": 5.0,
        "-.5": -0.5,
        f"{EM_SPACE}+1E3,\n": 1000.0,
    }
    invalid = [
        None,
        "",
        "-",
        ".",
        "NaN",
        "inf",
        "12d",
        "1f",
        "(5)",
        "1 2",
        "1e999",
        "0x1p3",
        "5%",
    ]
    check(
        numbers.parse_number,
        valid | dict.fromkeys([*invalid, "١٢", "1" * 50_000 + "x"]),
    )
    check(
        lambda x: numbers.parse_number(x, "%₹"),
        {"91.18%": 91.18, "₹ 1,200": 1200.0, "%": None},
    )


def test_whole_truncates_and_returns_null_when_out_of_range(check):
    edge_cases = {2.0**63: None, -(2.0**63): -(2**63), NAN: None, -INF: None}
    check(numbers.whole, {1234.9: 1234, -12.7: -12} | edge_cases, "double")
    check(
        lambda x: numbers.whole(x, "int"),
        {2147483647.9: 2147483647, 2.0**31: None},
        "double",
    )


def test_finite_or_null(check):
    cases = {NAN: None, INF: None, -INF: None, None: None, 0.0: 0.0, -1.7e308: -1.7e308}
    check(lambda _: numbers.finite("x"), cases, "double")


def test_exact_sum_avoids_floating_point_error_and_keeps_extreme_values(spark):
    groups = {
        1: [0.1, 0.2, -0.3],
        2: [0.35] * 3,
        3: [None],
        4: [1e-9, 2e-9],
        5: [1e200, 1.0],
    }
    df = create_df(
        spark, "g int, x double", [(g, x) for g, xs in groups.items() for x in xs]
    )
    sums = dict(
        collect_rows(df.groupBy("g").agg(numbers.exact_sum("x").alias("total")))
    )
    extremes = {
        4: pytest.approx(3e-9, rel=1e-12, abs=0),
        5: pytest.approx(1e200, rel=1e-12),
    }
    assert sums == {1: 0.0, 2: 1.05, 3: None} | extremes


@pytest.mark.parametrize("partitions", [1, 3])
def test_large_counts_sum_exactly_regardless_of_partitioning(spark, partitions):
    counts = Random(4).sample(range(10**11), 5000)
    df = create_df(
        spark, "n bigint, x double, huge double", [(n, n, 1e303) for n in counts]
    )
    totals = df.repartition(partitions).agg(*map(numbers.exact_sum, df.columns)).first()
    assert tuple(totals) == (sum(counts), sum(counts), pytest.approx(5e306))


def test_average_ticket_rounding_matches_exact_fractions(spark):
    rng = Random(3)
    value_volume_pairs = [
        (rng.randrange(-(10**9), 10**9), rng.randrange(1, 400)) for _ in range(20_000)
    ]
    exact_tickets = [
        Fraction(10 * value, volume) for value, volume in value_volume_pairs
    ]
    assert sum(ticket.denominator == 2 for ticket in exact_tickets) > 100
    df = create_df(
        spark,
        "value double, volume double",
        [(a / 100, b / 100) for a, b in value_volume_pairs],
    )
    rounded_df = df.select(
        F.round(numbers.average_ticket("value", "volume")).alias("ticket")
    )
    half = Fraction(1, 2)
    assert collect_rows(rounded_df) == [
        (int(t + half if t > 0 else t - half),) for t in exact_tickets
    ]


def test_each_month_format_parses_its_example(check):
    check(
        months.parse_month,
        dict.fromkeys([*months.FORMAT_PATTERNS, "2023-04-28"], month("2023-04")),
    )
    expected_formats = dict(zip(months.FORMAT_PATTERNS, months.FORMAT_PATTERNS))
    check(
        months.first_form,
        expected_formats | {"2023-04-28": "iso", "May-23": "April-23", "Total": None},
    )


def test_parse_date(check):
    valid = {
        "Apr-68": month("2068-04"),
        "APR-69": month("1969-04"),
        f"\tseptember 2023{NO_BREAK_SPACE}": month("2023-09"),
        "4/2023": month("2023-04"),
        "29-2-2024": date(2024, 2, 29),
    }
    invalid = [
        "Sept-23",
        "Apr  2023",
        "Apr 23",
        "Apr-023",
        "13/2023",
        "29-02-2023",
        "2023-4-28",
    ]
    check(
        months.parse_date,
        valid | dict.fromkeys([*invalid, "Apr-0000", "2023-02-30", "", None]),
    )
    short_format_cases = {
        "May-23": month("2023-05"),
        "2023-05-09": month("2023-05"),
        "June-23": None,
    }
    check(lambda x: months.parse_month(x, ["Apr-23"]), short_format_cases)


def test_month_in_file_name(check):
    dated = dict.fromkeys(
        ["eco_jan_2026.xlsx", "bank/ECO_01_20261.xls"], month("2026-01")
    )
    undated = ["eco_january_2026.xlsx", "a_all_2025_jan_2026.xlsx", "a_jan_2026/b.xlsx"]
    undated += ["a_13_2026", "a_00_2026", "a_jan_0000"]
    check(months.month_in_file_name, dated | dict.fromkeys(undated))


def test_guess_month_parses_only_unambiguous_labels(check):
    unambiguous = [
        *(
            "Sept'23",
            "Sep-2023*",
            "Sep. 2023 (P)",
            "SEP23",
            "15th September, 2023",
            "Sep 15, 2023",
        ),
        *(
            "2023 Sep",
            "2023/09",
            "2023M09",
            "202309",
            "20230915",
            "01.09.2023",
            "09/28/2023",
        ),
        *("2023-09-01 00:00:00", "2023-09-01T10:30:00Z", "September 2023 revised"),
    ]
    unparseable = [
        "Total",
        "Figures for 2023",
        "2023-24",
        "FY23",
        "Q2 2023",
        "Apr-Jun 2023",
    ]
    unparseable += ["Market 23", "", None]
    check(
        guess_month,
        dict.fromkeys(unambiguous, month("2023-09")) | dict.fromkeys(unparseable),
    )


def test_fiscal_attributes(check):
    def concat_fiscal_attributes(x):
        parts = (
            calendar.fiscal_label(x),
            calendar.fiscal_year(x),
            calendar.fiscal_month(x),
        )
        return F.concat_ws(" ", *parts)

    cases = {
        month("2024-04"): "FY2024-25 2025 1",
        date(2024, 3, 31): "FY2023-24 2024 12",
        month("1999-12"): "FY1999-00 2000 9",
    }
    check(concat_fiscal_attributes, cases, "date")


def test_utc_day_ignores_the_session_time_zone(spark, check):
    timestamps = [
        datetime(2024, 3, 1, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 9, tzinfo=UTC),
    ]
    with temporary_settings(spark, {"spark.sql.session.timeZone": "America/Anchorage"}):
        check(calendar.utc_day, {ts: ts.date() for ts in timestamps}, "timestamp")


def test_bank_type_keywords_match_substrings_in_priority_order(check):
    cases = {
        "Fino Payments Bank Ltd.": "Payment Bank",
        "Au Small Finance Bank": "SFB",
        "Maharashtra Gramin Bank": "RRB",
        "Saraswat Co-Operative Bank": "Co-op",
        "City Union Bank": "PSU",
        "Lucoma Bank": "PSU",
        "Telangana Grameena Bank": "Private",
    }
    check(banks.type_by_keywords, cases)


def test_name_key(check):
    cases = {
        "The Alpha-Bank (Ltd.) Limited": "alpha bank",
        "Theta Bánk Unlimited": "theta bánk unlimited",
        "The The Ltd Bank": "the ltd bank",
        "The Ltd.": "",
    }
    check(banks.name_key, cases)
