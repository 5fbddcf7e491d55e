"""Spikes and dips in one daily series.

A day is expected to follow the level of its surroundings, its weekday and
holidays. All three are medians, which single freak days don't move. Only
medians and whole multiples decide, so the unit of the amounts doesn't matter.
"""

from __future__ import annotations

import numpy as np

SEASON = 7
# Five whole weeks, so every weekday weighs the same in the level.
LEVEL_DAYS = 35
# A spike is this many times further off than nine tenths of the days.
USUAL_FACTOR = 4
# Where nine tenths of the days are as expected: times a usual amount.
AMOUNT_FACTOR = 15


def _level(y: np.ndarray) -> np.ndarray:
    """Median of the surrounding weeks; the first and last days share a window."""
    if len(y) <= LEVEL_DAYS:
        return np.full(len(y), np.median(y))
    medians = np.median(np.lib.stride_tricks.sliding_window_view(y, LEVEL_DAYS), axis=1)
    start = np.clip(np.arange(len(y)) - LEVEL_DAYS // 2, 0, len(medians) - 1)
    return medians[start]


def expected_amounts(y: np.ndarray, weekday: np.ndarray, holiday: np.ndarray) -> np.ndarray:
    """What level, weekday and holidays lead one to expect of each day."""
    expected = _level(y)
    for days in [weekday == day for day in range(SEASON)] + [holiday > 0]:
        if days.any():
            expected[days] += np.median((y - expected)[days])
    return expected


def clean(y: np.ndarray, weekday: np.ndarray, holiday: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(is_spike, cleaned)``: which days are spikes or dips, and the series
    with the expected amounts in their place. Fewer than a tenth are flagged."""
    y = np.asarray(y, dtype=float)
    expected = expected_amounts(y, np.asarray(weekday), np.asarray(holiday))
    off = np.abs(y - expected)
    usual = np.sort(off)[len(y) - 1 - (len(y) - 1) // 10]
    limit = USUAL_FACTOR * usual
    if usual == 0:
        amounts = np.sort(np.abs(y[y != 0]))
        limit = AMOUNT_FACTOR * amounts[(len(amounts) - 1) // 2] if len(amounts) > 1 else 0
    spike = off > limit
    usual_days = y[~spike]
    return spike, np.where(spike, np.clip(expected, usual_days.min(), usual_days.max()), y)
