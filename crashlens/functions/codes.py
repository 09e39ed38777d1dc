"""Validation and classification of coded fields: VINs, ZIP codes, ages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crashlens.functions.text import col_of

# A vehicle identification number: 17 characters, digits and capital letters
# except I, O and Q.
VIN_PATTERN = r"\A[0-9A-HJ-NPR-Z]{17}\z"
ZIP5_PATTERN = r"\A[0-9]{5}\z"
ZIP9_PATTERN = r"\A[0-9]{5}-[0-9]{4}\z"

# Driver age bands: (label, lowest age, highest age); the last band is open.
AGE_BANDS = (
    ("1-15", 1, 15),
    ("16-24", 16, 24),
    ("25-44", 25, 44),
    ("45-64", 45, 64),
    ("65+", 65, None),
)


def valid_vin(c: str | Column) -> Column:
    """The VIN trimmed of spaces and upper-cased if it is valid, else NULL.

    Valid means 17 characters from the VIN alphabet and not all zeros.
    """
    vin = F.upper(F.trim(col_of(c)))
    return F.when(vin.rlike(VIN_PATTERN) & (vin != F.lit("0" * 17)), vin)


def zip_class(c: str | Column) -> Column:
    """``null``, ``zip5``, ``zip9``, ``padded`` (valid once trimmed) or ``other``."""
    z = col_of(c)
    trimmed = F.trim(z)
    return (
        F.when(z.isNull(), "null")
        .when(z.rlike(ZIP5_PATTERN), "zip5")
        .when(z.rlike(ZIP9_PATTERN), "zip9")
        .when(trimmed.rlike(ZIP5_PATTERN) | trimmed.rlike(ZIP9_PATTERN), "padded")
        .otherwise("other")
    )


ZIP_CLASSES = ("null", "zip5", "zip9", "padded", "other")


def zip5(c: str | Column) -> Column:
    """Five-digit ZIP from a trimmed ZIP or ZIP+4; NULL for anything else."""
    trimmed = F.trim(col_of(c))
    return F.when(trimmed.rlike(ZIP5_PATTERN) | trimmed.rlike(ZIP9_PATTERN), F.substring(trimmed, 1, 5))


def age_band(c: str | Column) -> Column:
    """Age band label; ``unknown`` for NULL or ages below 1."""
    age = col_of(c)
    expr = F.when(age.isNull() | (age < 1), "unknown")
    for label, low, high in AGE_BANDS:
        expr = expr.when(age >= low if high is None else age.between(low, high), label)
    return expr
