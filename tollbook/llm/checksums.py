"""Column expressions that validate the checksums of account and identity numbers."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def extract_digits(value: Column) -> Column:
    """Remove all characters except ASCII digits."""
    return F.regexp_replace(value, "[^0-9]+", "")


def _digit_sum(value: Column, term_fn: Callable[[Column, Column], Column]) -> Column:
    """Sum ``term_fn(digit, position)`` over a string's digits, where position 0 is the rightmost digit."""
    digits = F.reverse(F.regexp_extract_all(value, F.lit("[0-9]"), 0))
    terms = F.transform(
        digits, lambda digit, position: term_fn(F.ascii(digit) - ord("0"), position)
    )
    return F.aggregate(terms, F.lit(0), lambda acc, x: acc + x)


def passes_luhn(value: Column) -> Column:
    """Validate a payment card's Luhn checksum: double every second digit from the right, then sum digits modulo 10."""

    def luhn_term(digit: Column, position: Column) -> Column:
        return (
            F.when(position % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    return _digit_sum(value, luhn_term) % 10 == 0


def passes_routing_check(value: Column) -> Column:
    """Validate a US ABA routing number checksum: weights 1, 7 and 3 from the right, modulo 10."""
    return (
        _digit_sum(
            value, lambda digit, position: digit * F.get(F.lit([1, 7, 3]), position % 3)
        )
        % 10
        == 0
    )


def passes_mod_11(value: Column) -> Column:
    """Validate a UK NHS number checksum: weights 1 to 10 from the right, modulo 11."""
    return _digit_sum(value, lambda digit, position: digit * (position + 1)) % 11 == 0


def passes_mod_97(account: Column) -> Column:
    """Validate an IBAN checksum: move the first four characters to the end, map A-Z to 10-35, expect 1 modulo 97."""
    rearranged = F.concat(F.substr(account, F.lit(5)), F.left(account, F.lit(4)))

    def update_remainder(remainder: Column, char: Column) -> Column:
        as_digit = remainder * 10 + F.ascii(char) - ord("0")
        as_letter = remainder * 100 + F.ascii(char) - 55
        return F.when(char <= "9", as_digit).otherwise(as_letter) % 97

    return (
        F.aggregate(
            F.regexp_extract_all(rearranged, F.lit("[0-9A-Z]"), 0),
            F.lit(0),
            update_remainder,
        )
        == 1
    )
