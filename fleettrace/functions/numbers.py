"""Report rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def round2(x: Column) -> Column:
    """Round half up to two decimals: ``floor(x*100 + 0.5 + 1e-9) / 100``.

    The tiny nudge makes ties such as 1.005, which are slightly below the tie
    in binary, round up the same way on every engine.
    """
    return F.floor(x * 100 + 0.5 + 1e-9) / 100
