"""Column expressions shared by the operators."""

from rankforge.functions.columns import (
    BOOKED_GRADE,
    CLICKED_GRADE,
    SENTINEL,
    SMOOTHING,
    clip_upper,
    fill_sentinel,
    flag,
    gain,
    is_missing,
    numeric_text,
    relevance,
    smooth,
)

__all__ = [
    "BOOKED_GRADE",
    "CLICKED_GRADE",
    "SENTINEL",
    "SMOOTHING",
    "clip_upper",
    "fill_sentinel",
    "flag",
    "gain",
    "is_missing",
    "numeric_text",
    "relevance",
    "smooth",
]
