"""Text cleaning helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c) -> Column:
    """Treat empty text as null, as lake files cannot tell them apart."""
    return F.nullif(_col(c), F.lit(""))


def scrub_delimiter_col(c, delimiter: str = ",", replacement: str = ";") -> Column:
    """Replace every delimiter character; a quote-unaware reader then keeps columns."""
    return F.replace(_col(c), F.lit(delimiter), F.lit(replacement))
