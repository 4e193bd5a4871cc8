"""Text cleaning as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_text(c: Column) -> Column:
    """Trim U+0020 spaces at both ends and turn the empty result into null.

    Spark's one-argument ``trim`` removes only the space character, so tabs and
    non-breaking spaces survive, as does letter case.
    """
    return F.nullif(F.trim(c), F.lit(""))
