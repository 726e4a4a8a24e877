"""Scalar building blocks: exact rounded ratios, calendar arithmetic on
zone-free timestamps, first-match rule chains and text keys."""

from marketlens.functions.numeric import exact_mean, pct, round_div
from marketlens.functions.rules import band_values, label_by_rules
from marketlens.functions.time import month_offset, month_start, week_start, whole_days

__all__ = ["round_div", "pct", "exact_mean", "label_by_rules", "band_values",
           "whole_days", "month_start", "week_start", "month_offset"]
