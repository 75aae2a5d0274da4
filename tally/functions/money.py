"""Rounding of money and quantities for display."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tally.functions.text import _col


def round_cents(c) -> Column:
    """Round to cents by scaling the double first: ``round(x * 100) / 100``, halves up.

    Scaling first means 1.005 (stored as 1.00499999...) gives 1.0, unlike
    ``round(x, 2)``, which rounds the decimal text and gives 1.01.
    """
    return F.round(_col(c) * F.lit(100.0)) / F.lit(100.0)
