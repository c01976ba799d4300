"""String and array column expressions shared by the operators that run entirely in the JVM."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"
TOTALS_PER_BLOCK = 256


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if it is used in a lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z. Pure ASCII strings use the much faster built-in ``lower``."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def fingerprint(text: Column) -> list[Column]:
    """Return a 128-bit hash as ``high`` and ``low``; 64 bits would collide at 10^10 texts."""
    return [F.xxhash64(text).alias("high"), F.xxhash64(F.lit(1), text).alias("low")]


def array_total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)


def map_adjacent_pairs(
    values: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func`` to each pair of adjacent array elements."""
    pair_count = F.greatest(F.size(values) - 1, F.lit(0))
    return F.zip_with(
        F.slice(values, 1, pair_count), F.slice(values, 2, pair_count), func
    )


def running_totals(values: Column) -> Column:
    """Return the inclusive prefix sums of an array.

    Appending to an array copies it, so long arrays are summed in blocks.
    """

    def compute_prefix_sums(items: Column, offset: Column) -> Column:
        return F.aggregate(
            items,
            F.array(offset),
            lambda acc, x: F.array_append(acc, F.element_at(acc, -1) + x),
        )

    def accumulate_blocks(blocks: Column) -> Column:
        offsets = compute_prefix_sums(
            F.transform(blocks, array_total), F.lit(0).cast("long")
        )
        block_prefix_sums = F.zip_with(
            blocks,
            F.slice(offsets, 1, F.size(blocks)),
            lambda block, offset: F.slice(
                compute_prefix_sums(block, offset), 2, TOTALS_PER_BLOCK
            ),
        )
        return F.flatten(block_prefix_sums)

    def split_into_blocks(items: Column) -> Column:
        block_starts = F.sequence(F.lit(1), F.size(items) + 1, F.lit(TOTALS_PER_BLOCK))
        return F.transform(
            block_starts, lambda start: F.slice(items, start, TOTALS_PER_BLOCK)
        )

    return let(let(values, split_into_blocks), accumulate_blocks)
