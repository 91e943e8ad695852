"""Column builders for the drug-likeness and classification measures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from compoundry.schemas import (
    LE_FACTOR,
    LE_SCALE,
    LIPINSKI_LIMITS,
    POTENCY_EDGES,
    POTENCY_LABELS,
    SOLUBILITY_EDGES,
    SOLUBILITY_LABELS,
)


def flag(predicate: Column) -> Column:
    """1 when the predicate is true, 0 when it is false or null."""
    return F.when(predicate, F.lit(1)).otherwise(F.lit(0))


def rule_violations(limits: Sequence[tuple[str, float]] = LIPINSKI_LIMITS) -> Column:
    """Number of columns strictly above their limit; a null adds 0."""
    total = None
    for name, limit in limits:
        term = flag(F.col(name) > F.lit(limit))
        total = term if total is None else total + term
    return total.cast("int")


def compliant(violations: Column) -> Column:
    """1 only for zero violations."""
    return flag(violations == 0).cast("int")


def ligand_efficiency(potency: str = "pic50", weight: str = "mw") -> Column:
    """potency * 1.37 / weight * 1000, left to right; null for a null input or zero weight."""
    return F.try_divide(F.col(potency) * F.lit(LE_FACTOR), F.col(weight)) * F.lit(LE_SCALE)


def bin_labels(c: str | Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Right-closed binning: (-inf, e0] -> l0, (e0, e1] -> l1, ..., (e_last, inf) -> l_last.

    Nulls (and -inf, which no bin holds) get no label.
    """
    if len(labels) != len(edges) + 1:
        raise ValueError("need one more label than edges")
    x = F.col(c) if isinstance(c, str) else c
    expr = F.when(x <= F.lit(float("-inf")), F.lit(None).cast("string"))
    for edge, label in zip(edges, labels):
        expr = expr.when(x <= F.lit(edge), F.lit(label))
    return expr.when(x > F.lit(edges[-1]), F.lit(labels[-1]))


def solubility_class(c: str | Column = "logs") -> Column:
    return bin_labels(c, SOLUBILITY_EDGES, SOLUBILITY_LABELS)


def potency_class(c: str | Column = "pic50") -> Column:
    return bin_labels(c, POTENCY_EDGES, POTENCY_LABELS)
