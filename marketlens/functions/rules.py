"""First-match label rules and value bands as ``CASE WHEN`` chains."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def label_by_rules(rules: Sequence[tuple[Column, str]], default: str | None) -> Column:
    """Label of the first rule whose condition holds; ``default`` otherwise.

    A NULL condition counts as not holding, as in ``CASE WHEN``.
    """
    expr = None
    for condition, label in rules:
        expr = F.when(condition, F.lit(label)) if expr is None else expr.when(condition, F.lit(label))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def band_values(value: Column, bands: Sequence[tuple[str, object, str]], default: str) -> Column:
    """Labelled ranges over one column, first match wins.

    ``bands`` holds ``(operator, bound, label)`` with operator one of
    ``<``, ``<=``, ``=``; a NULL value falls through to ``default``.
    """
    ops = {"<": lambda c, b: c < b, "<=": lambda c, b: c <= b, "=": lambda c, b: c == b}
    return label_by_rules([(ops[op](value, F.lit(bound)), label) for op, bound, label in bands],
                          default)
