"""Parse numbers, prices and pack weights from text, and compute exact price averages.

Only the digits 0 to 9 are recognized, and a number that overflows its type is treated as missing.
"""

import math
import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    coalesce,
    concat,
    format_number,
    lit,
    nanvl,
    regexp_extract,
    regexp_replace,
    replace,
    stddev_samp,
    when,
)

from marketsift.functions import ColumnOrName, as_column
from marketsift.functions.text import (
    empty_as_null,
    first_match,
    first_non_empty,
    joined,
    or_default,
    remove_substrings,
)

UNICODE_SPACE = r"(?U:\s)"
ASCII_SPACE = r"\s"

# Tokens to strip from a rent in pesos before parsing.
RENT_STRIP_TOKENS = ("$", "/mes", ".", ",", "\n")

# Exchange rates, in currency units per euro.
ExchangeRates = Mapping[str, float]
UNITS_PER_EURO = {"CLP": 980.0}

# A number followed by a weight unit.
_WEIGHT = r"(?<![0-9])([0-9]++[.,]?[0-9]*+)\s*+(?i)(kg|g)"

# A number with a fractional part.
_FRACTIONAL = r"(?<![0-9])([0-9]++[.,][0-9]++)"

# Values below the limit are summed in this type, which allows 10^15 of them without overflow.
_EXACT_TYPE = "decimal(28,12)"
_EXACT_LIMIT = 1e11


# --- Numbers


def is_finite(number: ColumnOrName) -> Column:
    """Check that a number is neither NaN nor infinite; null for null. Supports Parquet predicate pushdown."""
    number = as_column(number)
    return (number > -math.inf) & (number < math.inf)


def finite_or_null(number: ColumnOrName) -> Column:
    """Return the number as a double, or null if it is NaN or infinite."""
    # Modulo infinity preserves finite values and turns the rest into NaN, evaluating the input only once.
    return nanvl(as_column(number) % math.inf, lit(None))


def above(number: ColumnOrName, threshold: float) -> Column:
    """Check whether a number exceeds the threshold. False for NaN, although Spark sorts it above all other values."""
    number = as_column(number)
    return (number > threshold) & ~number.isNaN()


def extract_digits(text: ColumnOrName) -> Column:
    """Remove all non-digit characters, returning a string."""
    return regexp_replace(text, "[^0-9]+", "")


def _full_match(text: ColumnOrName, pattern: str) -> Column:
    return first_match(text, rf"\A{UNICODE_SPACE}*+({pattern}){UNICODE_SPACE}*+\z")


def plain_decimal(text: ColumnOrName) -> Column:
    """Parse an optional sign and digits with at most one dot as a double; return null for anything else.

    A bare cast would also accept ``1e3``, ``12d`` and ``NaN``.
    """
    return finite_or_null(
        _full_match(text, r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)").try_cast("double")
    )


def plain_integer(text: ColumnOrName) -> Column:
    """Parse an optional sign and digits as an int; return null for anything else."""
    return _full_match(text, "[+-]?[0-9]++").try_cast("int")


def parse_digit_string(text: ColumnOrName) -> Column:
    """Parse a digits-only string as a double; return null for anything else."""
    return finite_or_null(_full_match(text, "[0-9]++").try_cast("double"))


def replace_commas_with_dots(text: ColumnOrName) -> Column:
    """Replace every comma with a dot."""
    return replace(text, lit(","), lit("."))


def replace_first_comma_with_dot(text: ColumnOrName) -> Column:
    """Replace the first comma with a dot."""
    return regexp_replace(text, r"\A([^,]*+),", "$1.")


def decimal_comma(text: ColumnOrName) -> Column:
    """Parse a number with a comma or dot decimal separator, such as ``4,5``, as a double; null if invalid."""
    return plain_decimal(replace_commas_with_dots(text))


def count_or_zero(digits: ColumnOrName) -> Column:
    """Cast a digit string to an int, defaulting to 0 (unknown) on null or overflow."""
    return or_default(as_column(digits).try_cast("int"), 0)


def joined_count(text: ColumnOrName) -> Column:
    """Concatenate all digits in text such as ``2 dorm.`` into one int; 0 if there are none or on overflow."""
    return count_or_zero(empty_as_null(extract_digits(text)))


def first_integer(text: ColumnOrName) -> Column:
    """Extract the first digit sequence as an int, or null if there is none."""
    return first_match(text, "([0-9]+)").try_cast("int")


def first_number_text(text: ColumnOrName) -> Column:
    """Extract the first number as a string, keeping its dot or comma, or null if there is none."""
    return first_match(text, "([0-9]+[.,]?[0-9]*)")


def digits_before(
    text: ColumnOrName, units: Iterable[str], space_pattern: str = UNICODE_SPACE
) -> Column:
    """Extract the first digit sequence followed by one of ``units`` as a string, or null if there is none.

    Decimals are not supported, so ``54,5 m²`` gives 5.
    """
    return first_match(
        text,
        f"(?<![0-9])([0-9]++){space_pattern}*+(?:{'|'.join(map(re.escape, units))})",
    )


# --- Site-specific price formats


def strict_price(
    text: ColumnOrName, decoration: Iterable[str] = RENT_STRIP_TOKENS
) -> Column:
    """Strip the ``decoration`` tokens and parse a whole price; 0 unless only digits remain. ``UF 15`` gives 0."""
    return or_default(parse_digit_string(remove_substrings(text, decoration)), 0.0)


def digits_price(text: ColumnOrName) -> Column:
    """Parse all digits as one price, 0 if none. A discount badge corrupts it: ``$370.000 -5%`` gives 3700005."""
    return or_default(
        finite_or_null(empty_as_null(extract_digits(text)).try_cast("double")), 0.0
    )


def first_amount(text: ColumnOrName) -> Column:
    """Parse the first amount, ignoring separators; 0 if none. ``$370.000 -5%`` gives 370000."""
    return digits_price(regexp_extract(text, "[0-9][0-9.,]*", 0))


RENT_PARSERS = {
    "strict_price": strict_price,
    "digits_price": digits_price,
    "first_amount": first_amount,
}


def pound_price(text: ColumnOrName) -> Column:
    """Parse a price such as ``£1,045.17``; null if invalid."""
    return plain_decimal(remove_substrings(text, ("£", ",")))


def _keep_price_characters(text: ColumnOrName) -> Column:
    return regexp_replace(text, "[^0-9.,]+", "")


def comma_price(text: ColumnOrName) -> Column:
    """Parse a price such as ``54,99 €``; null if invalid, as with the two separators in ``1.234,56``."""
    return decimal_comma(_keep_price_characters(text))


def normalize_price_text(text: ColumnOrName) -> Column:
    """Keep only a price's digits and separators and replace the first comma with a dot, returning a string."""
    return replace_first_comma_with_dot(_keep_price_characters(text))


def join_price_parts(
    integer_part: ColumnOrName, fractional_part: ColumnOrName
) -> Column:
    """Combine a price's integer and fractional parts into one string: ``24,`` and ``99`` give ``24.99``."""
    price_text = joined(
        ".",
        first_non_empty(integer_part, default="0"),
        first_non_empty(fractional_part, default="0"),
    )
    return regexp_replace(price_text, "[^0-9.]+", "")


def in_euros(
    price: ColumnOrName,
    currency: ColumnOrName,
    units_per_euro: ExchangeRates = UNITS_PER_EURO,
) -> Column:
    """Convert a price to euros. A null or unlisted currency is assumed to be euros already."""
    currency = as_column(currency)
    rates = [when(currency == code, rate) for code, rate in units_per_euro.items()]
    return as_column(price) / coalesce(*rates, lit(1.0))


def money_label(amount: ColumnOrName) -> Column:
    """Format an amount like ``$616,501``, rounding half up. ``format_number`` alone would round half to even."""
    return concat(lit("$"), format_number(F.round(amount), 0))


# --- Pack weights and prices per kilogram


def _first_decimal(text: ColumnOrName, pattern: str) -> Column:
    return finite_or_null(
        replace_commas_with_dots(first_match(text, pattern)).try_cast("double")
    )


def listed_unit_price(format_text: ColumnOrName) -> Column:
    """Extract the listed price per kilogram, assumed to be the first number with a fractional part.

    A preceding fractional pack weight is mistaken for the price: ``2,5 kg 8,00 €/kg`` gives 2.5.
    """
    return _first_decimal(format_text, _FRACTIONAL)


def pack_weight(format_text: ColumnOrName) -> Column:
    """Extract the first weight in kilograms, converting from grams if the whole text has a ``g`` but no ``kg``.

    The check is case-sensitive, so ``12 Kg`` gives 0.012, and ``400 g 9,50 €/kg`` gives 400.
    """
    text = as_column(format_text)
    is_grams = text.contains("g") & ~text.contains("kg")
    return _first_decimal(text, _WEIGHT) / when(is_grams, 1000.0).otherwise(1.0)


def pack_weight_by_unit(format_text: ColumnOrName) -> Column:
    """Extract the first weight in kilograms, using the unit that follows it. ``12 Kg`` gives 12 and ``400 g`` 0.4."""
    is_grams = regexp_extract(format_text, _WEIGHT, 2).isin("g", "G")
    return _first_decimal(format_text, _WEIGHT) / when(is_grams, 1000.0).otherwise(1.0)


# --- Aggregates whose rounding and ties do not depend on the order of summation


def exact_mean(values: ColumnOrName, scale: int | None = None) -> Column:
    """Compute the mean in decimal arithmetic, optionally rounded half up to ``scale`` decimal places.

    In floating point, the mean of 1.00 and 1.01 is slightly below 1.005 and may round down, so the values
    are summed as decimals. A group with a value too large for the decimal type falls back to doubles.
    """
    values = as_column(values)
    fits_decimal = F.abs(values) < _EXACT_LIMIT
    decimal_mean = avg(when(fits_decimal, values).cast(_EXACT_TYPE))
    double_mean = avg(values)
    if scale is not None:
        decimal_mean = F.round(decimal_mean, scale)
        double_mean = F.round(double_mean, scale)
    return when(bool_and(fits_decimal), decimal_mean.cast("double")).otherwise(
        double_mean
    )


def rounded_stddev(values: ColumnOrName, scale: int) -> Column:
    """Return the sample standard deviation rounded half up, after removing floating-point error that can hide a tie."""
    return F.round(F.round(stddev_samp(values), scale + 8), scale)
