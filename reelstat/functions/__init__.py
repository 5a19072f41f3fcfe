"""Column expressions shared by the operators."""

from reelstat.functions.binning import histogram_bin, histogram_edges
from reelstat.functions.columns import (
    hex_prefix_bucket,
    is_whole,
    null_safe_eq,
    on_half_star_scale,
    rated_at,
    rating_day,
    rating_year,
    round_half_up,
    split_hash,
)

__all__ = [
    "hex_prefix_bucket",
    "histogram_bin",
    "histogram_edges",
    "is_whole",
    "null_safe_eq",
    "on_half_star_scale",
    "rated_at",
    "rating_day",
    "rating_year",
    "round_half_up",
    "split_hash",
]
