"""Text cleaning for fixed-width extract values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean(c: Column | str) -> Column:
    """Trim blanks at both ends and turn empty text into NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nullif(F.trim(c), F.lit(""))


def strip_blanks(c: Column | str) -> Column:
    """Remove every blank inside a code, then turn empty text into NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nullif(F.replace(c, F.lit(" "), F.lit("")), F.lit(""))
