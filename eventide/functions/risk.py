"""Risk level rule for rolling case counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def risk_level(cases, outbreaks) -> Column:
    """Level 1 to 4, first match wins.

    1: cases >= 100 or outbreaks >= 20; 2: cases >= 10 or outbreaks >= 5;
    3: cases >= 1 or outbreaks >= 1; 4 otherwise.
    """
    c = F.col(cases) if isinstance(cases, str) else cases
    o = F.col(outbreaks) if isinstance(outbreaks, str) else outbreaks
    return (
        F.when((c >= 100) | (o >= 20), F.lit(1))
        .when((c >= 10) | (o >= 5), F.lit(2))
        .when((c >= 1) | (o >= 1), F.lit(3))
        .otherwise(F.lit(4))
    )
