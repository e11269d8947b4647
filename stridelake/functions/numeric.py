"""Numeric helpers that keep rounding identical to rounding the exact binary double.

Spark's `round`/`bround` go through a decimal conversion of the printed value, which
differs from rounding the exact binary value on some inputs. `format_number` rounds the
exact binary value with half-even ties, so round-tripping through it gives the expected
result while staying a JVM-side expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_exact(col: Column, digits: int) -> Column:
    """Round a double to `digits` decimals by its exact binary value, ties to even."""
    pattern = "0." + "0" * digits if digits > 0 else "0"
    return F.call_function("format_number", col, F.lit(pattern)).cast("double")
