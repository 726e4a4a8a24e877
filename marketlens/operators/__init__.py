"""Reusable analytic operators: shared fact tables, period totals and growth,
cohorts, person measures, delivery buckets and exact distributed
orderings (positions, tiles, ranks and percentiles)."""
