"""Locale-independent display labels for sizes, counts and durations."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from triloom.functions.numbers import floor_divide, is_finite

KIB = 1024
MIB = 1024 * KIB

# Block sizes in the parameter sweep grid, in MiB.
STANDARD_BLOCK_MIB = (64, 128, 256)


def _format_two_decimals(value: Column, unit: str) -> Column:
    return F.format_string(f"%.2f{unit}", F.bround(value, 2))


def duration_label(seconds: Column) -> Column:
    """Format a duration like ``1.50s`` if under a minute, otherwise like ``2m 3.00s``; null if not finite."""
    minutes = F.format_string("%.0fm ", (seconds - seconds % 60) / 60)
    # Use decimal arithmetic so that 62.675 % 60 rounds like 2.675; with doubles the remainder is 2.67499...
    remainder = F.coalesce(
        (seconds.try_cast("decimal(35, 15)") % 60).cast("double"), seconds % 60
    )
    label = F.when(seconds < 60, _format_two_decimals(seconds, "s"))
    return F.when(
        is_finite(seconds),
        label.otherwise(F.concat(minutes, _format_two_decimals(remainder, "s"))),
    )


def byte_size_label(size: Column) -> Column:
    """Format a byte count in binary units, e.g. ``512B``, ``1.50KB`` or ``11.25MB``."""
    return (
        F.when(size < KIB, F.concat(size.cast("string"), F.lit("B")))
        .when(size < MIB, _format_two_decimals(size / KIB, "KB"))
        .when(size >= MIB, _format_two_decimals(size / MIB, "MB"))
    )


def whole_mib_label(size: Column) -> Column:
    """Format a byte count rounded down to whole MiB, e.g. ``64MB``."""
    return F.concat(floor_divide(size, MIB).cast("string"), F.lit("MB"))


def standard_block_label(size: Column) -> Column:
    """Return `whole_mib_label` for a standard block size, otherwise null."""
    return F.when(
        size.isin([mib * MIB for mib in STANDARD_BLOCK_MIB]), whole_mib_label(size)
    )


def thousands_label(count: Column) -> Column:
    """Format a count rounded down to whole thousands, e.g. ``250K``."""
    return F.concat(floor_divide(count, 1000).cast("string"), F.lit("K"))
