"""Histogram binning with right-closed bins centred on multiples of the width.

For values with minimum ``lo`` and maximum ``hi`` and ``bins`` bins::

    w      = (hi - lo) / (bins - 1)            0.1 when hi == lo
    origin = w/2 + floor((lo - w/2) / w) * w
    bin    = max(0, ceil((x - origin) / w - 1e-8) - 1)

A value on an inner edge falls in the lower bin. ``width_bucket`` is
left-closed, so it is not used.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EDGE_TOLERANCE = 1e-8


def histogram_edges(lo: float, hi: float, bins: int) -> tuple[float, float]:
    """Width and origin of the bins for values spanning ``[lo, hi]``."""
    if bins < 2:
        raise ValueError("bins must be at least 2")
    width = (hi - lo) / (bins - 1) if hi != lo else 0.1
    origin = width / 2 + math.floor((lo - width / 2) / width) * width
    return width, origin


def histogram_bin(x: Column, width: float, origin: float) -> Column:
    """Bin index of ``x`` (an INT column)."""
    raw = F.ceil((x - F.lit(origin)) / F.lit(width) - F.lit(EDGE_TOLERANCE)) - 1
    return F.greatest(F.lit(0), raw).cast("int")


def python_bin(x: float, width: float, origin: float) -> int:
    """The same rule evaluated in Python, for the bin of the maximum."""
    return max(0, math.ceil((x - origin) / width - EDGE_TOLERANCE) - 1)
