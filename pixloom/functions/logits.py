"""Predictions and losses from arrays of logits, in double precision."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    array_min,
    array_position,
    array_repeat,
    array_size,
    coalesce,
    exists,
    exp,
    get,
    greatest,
    isnull,
    lit,
    log,
    when,
    zip_with,
)

Loss = Callable[[Column, Column], Column]


def is_finite(value: Column) -> Column:
    """Return whether a number is neither NaN nor infinite. Spark sorts NaN above infinity."""
    return F.abs(value) < math.inf


def all_finite(values: Column) -> Column:
    """Return whether an array is non-empty and all its elements are non-null and finite. Never returns null."""
    # array_contains returns null if the array has a null but no NaN. Unlike forall, it supports codegen.
    has_no_nan_or_null = ~array_contains(values, lit(math.nan).cast("float"))
    has_finite_bounds = is_finite(array_min(values)) & is_finite(array_max(values))
    return coalesce(has_no_nan_or_null & has_finite_bounds, lit(False))


def is_vector(values: Column, length: int) -> Column:
    """Return whether an array consists of exactly ``length`` finite numbers. Never returns null."""
    return array_size(values).eqNullSafe(length) & all_finite(values)


def array_sum(
    values: Column, transform: Callable[[Column], Column] = lambda value: value
) -> Column:
    """Sum ``transform(value)`` over an array."""
    return aggregate(
        values, lit(0.0), lambda acc, value: acc + transform(value.cast("double"))
    )


def is_valid_prediction(logits: Column, label: Column) -> Column:
    """Return whether all logits are finite and the label is a valid index into them. Never returns null."""
    return all_finite(logits) & get(logits, label).isNotNull()


def argmax(logits: Column) -> Column:
    """Return the index of the first maximum logit (NaN is largest), or null if there are no logits or any is null."""
    index = array_position(logits, array_max(logits)) - 1
    return when(~exists(logits, isnull), index.cast("int"))


def cross_entropy(logits: Column, label: Column) -> Column:
    """Compute ``ln(sum(exp(logits))) - logits[label]`` without overflow."""
    shifted = _subtract_max(logits)
    return log(array_sum(shifted, exp)) + (
        array_max(logits).cast("double") - get(logits, label)
    )


def brier(logits: Column, label: Column) -> Column:
    """Compute the Brier score: the squared distance between the softmax probabilities and the one-hot label."""
    exp_logits = F.transform(_subtract_max(logits), lambda value: exp(value))
    probs = _combine_with_scalar(
        exp_logits, array_sum(exp_logits), lambda value, total: value / total
    )
    errors = F.transform(
        probs, lambda prob, index: prob - (index == label).cast("double")
    )
    return array_sum(errors, lambda error: error * error)


def hinge(logits: Column, label: Column) -> Column:
    """Compute the multiclass hinge loss with a margin of 1, summed over the non-target classes."""
    target_logit = get(logits, label).cast("double")
    other_logits = F.filter(logits, lambda _, index: index != label)
    return array_sum(
        other_logits, lambda logit: greatest(lit(0.0), 1 + logit - target_logit)
    )


def _subtract_max(logits: Column) -> Column:
    return _combine_with_scalar(
        logits,
        array_max(logits),
        lambda value, max_logit: value.cast("double") - max_logit,
    )


def _combine_with_scalar(
    values: Column, scalar: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Combine each element with ``scalar``, avoiding the per-element re-evaluation it would incur inside a lambda."""
    return zip_with(values, array_repeat(scalar, array_size(values)), combine)
