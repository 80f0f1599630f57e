"""Column expressions for bit counts and cumulative sums within a row."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tollbook.functions.binding import let

_BLOCK = 128


def hamming_distance(left: Column, right: Column, size: int) -> Column:
    """Return the bitwise Hamming distance between two arrays of ``size`` integers."""
    return sum(F.bit_count(left[i].bitwiseXOR(right[i])) for i in range(size))


def count_common_bits(
    left: Column, right: Column, field_names: Sequence[str]
) -> Column:
    """Count the bits set in both structs across the integer fields in ``field_names``."""
    return sum(F.bit_count(left[name].bitwiseAND(right[name])) for name in field_names)


def _cumulative_sums_from(initial: Column, numbers: Column) -> Column:
    return F.aggregate(
        numbers,
        F.array(initial),
        lambda acc, x: F.array_append(acc, F.element_at(acc, -1) + x),
    )


def cumulative_sums(numbers: Column) -> Column:
    """Return the inclusive prefix sums of an integer array.

    Each append copies the array, so the sums are computed in blocks to stay efficient on very long arrays.
    """

    def compute_block_sums(values: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(_BLOCK)
        )
        return F.transform(
            starts,
            lambda start: _cumulative_sums_from(
                F.lit(0), F.slice(values, start, _BLOCK)
            ),
        )

    def merge_block_sums(sums: Column) -> Column:
        offsets = F.slice(
            _cumulative_sums_from(
                F.lit(0), F.transform(sums, lambda block: F.element_at(block, -1))
            ),
            1,
            F.size(sums),
        )
        adjusted_sums = F.zip_with(
            sums,
            offsets,
            lambda block, offset: F.transform(
                F.slice(block, 2, _BLOCK), lambda x: x + offset
            ),
        )
        return F.flatten(adjusted_sums)

    return let(let(numbers, compute_block_sums), merge_block_sums)
