"""Parse numbers from text and aggregate them without floating-point error."""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from paytally.functions.text import SPACE_PATTERN

# Stricter than Spark's cast, which also accepts NaN, inf, 12d and hexadecimal.
_NUMBER_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_PADDED_NUMBER_PATTERN = rf"^{SPACE_PATTERN}*+({_NUMBER_PATTERN}){SPACE_PATTERN}*+\z"


def finite_or_null_sql(figure: str) -> str:
    """Build SQL that replaces NaN and infinite values with null."""
    return f"if(abs({figure}) < double('inf'), {figure}, NULL)"


def finite(figure: str) -> Column:
    """Replace NaN and infinite values in the named column with null."""
    return F.expr(finite_or_null_sql(f"`{figure}`"))


def parse_number(text: Column | str, symbols: str = "") -> Column:
    """Parse text as a double, ignoring all commas and ``symbols``; null if invalid."""
    for symbol in "," + symbols:
        text = F.replace(text, F.lit(symbol))
    number = F.get(
        F.regexp_extract_all(text, F.lit(_PADDED_NUMBER_PATTERN), 1), 0
    ).cast("double")
    # Overflow gives inf, and inf * 0 is NaN. Unlike a conditional, this parses the text only once.
    return F.nanvl(number + number * 0, F.lit(None))


def whole(figure: Column, kind: str = "bigint") -> Column:
    """Truncate toward zero; null outside the range of the integer type."""
    truncated = figure.try_cast(kind)
    # The cast alone would clamp 2^63 to the maximum bigint.
    return F.when(figure < 2.0**63, truncated) if kind == "bigint" else truncated


def parse_numeric(text: Column | str, kind: str, symbols: str = "") -> Column:
    """Parse text as the data type ``kind``: double, int or bigint."""
    number = parse_number(text, symbols)
    return number if kind == "double" else whole(number, kind)


def to_millionths_sql(figure: str) -> str:
    """Build SQL that scales a value by 1e6, giving an integer if it has up to six decimal places.

    Doubles subtract integers exactly up to 2^53 and divide them with a single rounding, so exact
    ties in ratios of values below 9e9 round correctly. Larger values, or those with more decimal
    places, keep ordinary double precision.
    """
    scaled = f"({figure}) * 1e6"
    return f"if(rint({scaled}) / 1e6 = ({figure}), rint({scaled}), {scaled})"


def to_millionths(figure: str) -> Column:
    """Scale the named column by 1e6; see :func:`to_millionths_sql`."""
    return F.expr(to_millionths_sql(figure))


def split_decimal_sql(figure: str) -> tuple[str, str]:
    """Build SQL that splits a value into a decimal and a residual double.

    The residual is zero for values below 1e22 with up to six decimal places. Summing the two parts
    separately gives a total that is independent of row order and includes every finite value.
    """
    decimal = f"if(abs({figure}) >= 1e22, 0, try_cast({figure} AS DECIMAL(28, 6)))"
    return decimal, f"({figure} - double({decimal}))"


def exact_sum(figure: str, over: WindowSpec | None = None) -> Column:
    """Sum the named column using decimal arithmetic, ignoring nulls."""
    decimal, residual = (
        F.sum(F.expr(part)) for part in split_decimal_sql(f"`{figure}`")
    )
    if over is not None:
        decimal = decimal.over(over)
        residual = residual.over(over)
    return decimal.cast("double") + residual


def rounded_total_sql(decimal: str, residual: str, scale: int) -> str:
    """Build SQL that adds the two :func:`split_decimal_sql` sums, rounding half away from zero."""
    exact = f"double(round({decimal}, {scale}))"
    return (
        f"if({residual} = 0, {exact}, round(double({decimal}) + {residual}, {scale}))"
    )


def rounded_quotient_sql(dividend: str, divisor: str) -> str:
    """Build SQL that rounds a decimal quotient to the nearest integer; null if the divisor is 0.

    Rounding uses the remainder because dividing high-precision decimals reduces the result's scale.
    """
    remainder = f"try_mod({dividend}, {divisor})"
    adjustment = f"if(abs({remainder}) >= abs({divisor}) - abs({remainder}), sign({remainder}) * sign({divisor}), 0)"
    return f"(double(try_divide({dividend} - {remainder}, {divisor})) + {adjustment})"


def percent_of(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total``; null if the total is 0."""
    return F.try_divide(part, total) * 100


def growth_pct(figure: Column | str, base: Column | str) -> Column:
    """Return the percentage growth over ``base``; null if the base is 0."""
    return (F.try_divide(figure, base) - 1) * 100


def average_ticket_sql(value_cr: str, volume_mn: str) -> str:
    """Build SQL for average rupees per payment (1 crore = 10 million); null if the volume is 0."""
    exact = f"try_divide(10 * {to_millionths_sql(value_cr)}, {to_millionths_sql(volume_mn)})"
    is_safe_to_scale = f"greatest(abs({value_cr}), abs({volume_mn})) < 1e300"
    return f"if({is_safe_to_scale}, {exact}, 10 * try_divide({value_cr}, {volume_mn}))"


def average_ticket(value_cr: str, volume_mn: str) -> Column:
    """Compute the unrounded average rupees per payment from the two named columns."""
    return F.expr(average_ticket_sql(value_cr, volume_mn))
