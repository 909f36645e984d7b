"""Expressions that bucket values into labelled ranges."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

HIGH, MEDIUM, LOW = LEVELS = ("HIGH", "MEDIUM", "LOW")


def first_match(conditions: Mapping[Any, Column], otherwise: Any = None) -> Column:
    """Build a CASE WHEN expression that returns the label of the first true condition."""
    (label, condition), *rest = conditions.items()
    case_expr = F.when(condition, label)
    for label, condition in rest:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def relabel(value: Column, labels: Mapping[Any, Any]) -> Column:
    """Look up ``value`` in ``labels``, returning null if there is no match."""
    return F.coalesce(*(F.when(value == key, label) for key, label in labels.items()))


def level(value: Column, high_from: float, medium_from: float) -> Column:
    """Classify ``value`` as HIGH, MEDIUM or LOW using inclusive lower bounds."""
    return first_match({HIGH: value >= high_from, MEDIUM: value >= medium_from}, LOW)


def level_order(column: str) -> Column:
    """Return a sort key that orders HIGH before MEDIUM before LOW."""
    return relabel(F.col(column), {name: rank for rank, name in enumerate(LEVELS)})


def rain_band(millimetres: Column) -> Column:
    bands = {
        "No Rain": millimetres == 0,
        "Light Rain": millimetres <= 2,
        "Moderate Rain": millimetres <= 5,
    }
    return first_match(bands, "Heavy Rain")


def temperature_band(celsius: Column) -> Column:
    bands = {"Cool": celsius < 18, "Moderate": celsius < 23, "Warm": celsius < 27}
    return first_match(bands, "Hot")


def humidity_band(percent: Column) -> Column:
    return first_match({"Low": percent < 50, "Medium": percent < 70}, "High")


def discount_band(price_factor: Column) -> Column:
    bands = {"No Discount": price_factor == 1, "Discount Applied": price_factor < 1}
    return first_match(bands, "Above 1")
