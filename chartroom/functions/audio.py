"""The eight audio features that dashboards and models compare."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

FEATURES = (
    "acousticness",
    "danceability",
    "energy",
    "liveness",
    "loudness",
    "speechiness",
    "tempo",
    "valence",
)

# Typical loudness (dB) and tempo (beats per minute). Dividing by these scales both to about 1,
# comparable to the other features.
SCALE_DIVISORS = {"loudness": -8, "tempo": 130}


def scaled_features() -> list[Column]:
    """Return all feature columns on a common scale, keeping their original names."""
    return [
        (
            (col(name) / SCALE_DIVISORS[name]).alias(name)
            if name in SCALE_DIVISORS
            else col(name)
        )
        for name in FEATURES
    ]


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    value = col(value) if isinstance(value, str) else value
    return when(F.abs(value) < float("inf"), value)
