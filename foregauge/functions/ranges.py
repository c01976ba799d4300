"""Range validation and missing-value handling."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Bounds:
    """An inclusive range. Apply :func:`nan_to_null` first: Spark orders NaN above all numbers."""

    lowest: float
    highest: float = float("inf")

    def below(self, value: Column) -> Column:
        return value < self.lowest

    def above(self, value: Column) -> Column:
        return value > self.highest

    def broken_by(self, value: Column) -> Column:
        """Return whether a value is out of range. Null yields false."""
        return (self.below(value) | self.above(value)).eqNullSafe(True)

    def clamp(self, value: Column) -> Column:
        """Clamp a value to the range. Unlike ``greatest`` and ``least``, this preserves nulls."""
        lower_clamped = F.when(self.below(value), self.lowest)
        return lower_clamped.when(self.above(value), self.highest).otherwise(value)


# Physically plausible values, in °C, percent, millimetres and percent.
VALID_RANGES = {
    "temperature_2m": Bounds(-40.0, 60.0),
    "relative_humidity_2m": Bounds(0.0, 100.0),
    "precipitation": Bounds(0.0),
    "precipitation_probability": Bounds(0.0, 100.0),
}

# The standard load clamps these measures and leaves precipitation as reported.
CLAMPED_RANGES = {
    name: bounds for name, bounds in VALID_RANGES.items() if name != "precipitation"
}


def nan_to_null(value: Column | str) -> Column:
    """Convert NaN to null, since source feeds use both to mark missing values."""
    return F.nanvl(value, F.lit(None))
