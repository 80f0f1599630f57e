"""Lenient type conversion: invalid or out-of-range values become null, regardless of ANSI mode.

These functions take and return Spark SQL expression strings. A wide schema then needs one JVM call,
whereas building the same expressions from ``Column`` objects takes about a thousand.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
)

# Digits with an optional sign, decimal point and exponent.
_MANTISSA = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)"
DECIMAL_NUMBER = _MANTISSA + r"(?:[eE][+-]?+\d++)?+"

_NUMBER_WITHOUT_EXPONENT = r"[+-]?+\d++\.?+\d*+"
_UNDERFLOW_NUMBER = _MANTISSA + r"[eE]-0*+\d{5,}+"
_LONG_LIMIT = f"{2**63}D"


def quote_identifier(name: str) -> str:
    """Quote a column name for use in SQL."""
    return "`" + name.replace("`", "``") + "`"


def _matches_with_whitespace(expr: str, pattern: str) -> str:
    return rf"{expr} RLIKE r'\A\s*+{pattern}\s*+\z'"


def text_to_double(expr: str) -> str:
    """Parse a decimal string as a double. Unlike a cast, this rejects ``NaN``, ``inf``, ``1e999`` and ``1d``."""
    parsed = f"try_cast({expr} AS DOUBLE)"
    return f"CASE WHEN {_matches_with_whitespace(expr, DECIMAL_NUMBER)} AND abs({parsed}) < double('inf') THEN {parsed} END"


def text_to_long(expr: str) -> str:
    """Parse a decimal string as a long, truncating toward zero. Exact over the full 64-bit range."""
    # Rescaling a decimal like ``1e-999999999`` would take minutes.
    return f"""CASE
        WHEN {_matches_with_whitespace(expr, _NUMBER_WITHOUT_EXPONENT)} THEN try_cast(substring_index({expr}, '.', 1) AS BIGINT)
        WHEN {_matches_with_whitespace(expr, _UNDERFLOW_NUMBER)} THEN 0
        WHEN {_matches_with_whitespace(expr, DECIMAL_NUMBER)} THEN try_cast(try_cast({expr} AS DECIMAL(38, 18)) AS BIGINT)
    END"""


def text_to_boolean(expr: str) -> str:
    """Parse ``true`` or ``false`` (case-insensitive), or a number (non-zero is true), as a boolean."""
    is_boolean_literal = _matches_with_whitespace(expr, "(?i:true|false)")
    return f"if({is_boolean_literal}, try_cast({expr} AS BOOLEAN), {text_to_double(expr)} != 0)"


def double_to_long(expr: str) -> str:
    """Truncate a double toward zero. NaN, infinities and values outside the 64-bit range become null."""
    in_range = f"{expr} >= -{_LONG_LIMIT} AND {expr} < {_LONG_LIMIT}"
    return f"CASE WHEN {in_range} THEN try_cast({expr} AS BIGINT) END"


def has_fraction(expr: str, source_type: DataType) -> str:
    """Check whether a number or decimal string has a non-zero fractional part."""
    if not isinstance(source_type, StringType):
        return f"{expr} % 1 != 0"
    # A double loses the fractional part of a large number, so check the digits when there is no exponent.
    is_plain_decimal = _matches_with_whitespace(expr, _NUMBER_WITHOUT_EXPONENT)
    return rf"if({is_plain_decimal}, {expr} RLIKE r'\.0*+[1-9]', {text_to_double(expr)} % 1 != 0)"


def convert(expr: str, source_type: DataType, target_type: DataType) -> str:
    """Convert ``expr`` from ``source_type`` to ``target_type``."""
    if source_type == target_type:
        return expr
    if isinstance(source_type, StringType):
        if isinstance(target_type, IntegralType):
            expr = text_to_long(expr)
        elif isinstance(target_type, (FloatType, DoubleType)):
            expr = text_to_double(expr)
        elif isinstance(target_type, BooleanType):
            expr = text_to_boolean(expr)
    elif isinstance(source_type, (FloatType, DoubleType)):
        if isinstance(target_type, IntegralType):
            expr = double_to_long(expr)
        elif isinstance(target_type, BooleanType):
            expr = f"if(isnan({expr}), NULL, {expr} != 0)"
    return f"try_cast({expr} AS {target_type.simpleString()})"
