"""Macros for expressions shared by the SQL files, invoked as ``@name(arguments)``."""

from __future__ import annotations

import re

_WHITE_SPACE = r"[\t-\r\x{85}\pZ]"

MACROS = {
    "space": f"'{_WHITE_SPACE}'",
    "strip": f"regexp_replace($1, '^{_WHITE_SPACE}+|{_WHITE_SPACE}+$', '', 'g')",
    "finite": "CASE WHEN isfinite($1) THEN $1 END",
    "exact": "CAST(CAST($1 AS VARCHAR) AS DECIMAL(28, 8))",
    "total": "CAST(sum(@exact($1)) AS DOUBLE)",
    "first_day": "CAST(date_trunc('month', $1) AS DATE)",
    "month_no": "(year($1) * 12 + month($1))",
    "fy_num": "CAST(year($1) + CASE WHEN month($1) >= 4 THEN 1 ELSE 0 END AS INTEGER)",
    "fy_month": "CAST((month($1) + 8) % 12 + 1 AS INTEGER)",
    "fy": "printf('FY%d-%02d', @fy_num($1) - 1, @fy_num($1) % 100)",
    "plain": r"regexp_extract($1, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$')",
    "number": "@finite(TRY_CAST(@plain(@strip(replace($1, chr(44), ''))) AS DOUBLE))",
    "int": "TRY_CAST(trunc($1) AS INTEGER)",
    "bigint": "TRY_CAST(trunc($1) AS BIGINT)",
    "has": "contains(lower($1), $2)",
    "units": "CAST(($1) * 100000000 AS HUGEINT)",
    # The quotient of two decimals, rounded half away from zero to a multiple of 1 / $3.
    "rounded": (
        "(CAST(sign($1) * sign($2) * ((2 * $3 * abs(@units($1)) + abs(@units($2)))"
        " // nullif(2 * abs(@units($2)), 0)) AS DOUBLE) / $3)"
    ),
}


def _parse_arguments(sql: str, start: int) -> tuple[list[str], int]:
    arguments, depth = [], 0
    for end in range(start, len(sql)):
        if not depth and sql[end] in ",)":
            arguments.append(sql[start:end].strip())
            start = end + 1
            if sql[end] == ")":
                return arguments, start
        depth += (sql[end] == "(") - (sql[end] == ")")
    raise ValueError("unclosed shorthand")


def expand_macros(sql: str) -> str:
    """Expand all macro calls in ``sql``, including nested calls."""
    while macro_call := re.search(r"@(\w+)\(", sql):
        arguments, end = _parse_arguments(sql, macro_call.end())
        expansion = re.sub(
            r"\$(\d)",
            lambda placeholder: arguments[int(placeholder[1]) - 1],
            MACROS[macro_call[1]],
        )
        sql = sql[: macro_call.start()] + expansion + sql[end:]
    return sql
