"""Scalar column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

# Quality bands on a mean rating, checked in this order: above 8 is 'star',
# 7 to 8 inclusive 'good', 6 up to (not including) 7 'average', below 6 'bad'.
QUALITY_BANDS = (("star", 8.0), ("good", 7.0), ("average", 6.0), ("bad", None))


def quality_class(mean: Column | str, bands=QUALITY_BANDS) -> Column:
    """Label a mean by ``bands``: the first band is strictly above its edge,
    the middle ones at or above theirs, the last takes the rest; a NULL mean
    gives NULL."""
    mean = F.col(mean) if isinstance(mean, str) else mean
    (top, top_edge), *middle, (last, _) = bands
    expr = F.when(mean > top_edge, top)
    for label, edge in middle:
        expr = expr.when(mean >= edge, label)
    return expr.when(mean.isNotNull(), last)


def changed(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """True when any pair differs, NULL counting as equal only to NULL."""
    out = F.lit(False)
    for a, b in zip(left, right):
        out = out | ~a.eqNullSafe(b)
    return out


def empty_array(element_type: DataType | str) -> Column:
    """A typed empty array, so ``concat`` of a new entity's history is not NULL."""
    return F.array().cast(f"array<{element_type if isinstance(element_type, str) else element_type.simpleString()}>")


def _pow2(exponent: Column) -> Column:
    """``2^exponent`` as a long; ``F.shiftleft`` only takes a constant shift."""
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), exponent)


def datelist_mask(dates: Column, as_of: Column, days: int = 31, top_bit: int = 31) -> Column:
    """Fold a date list into a bitmask: a date ``age`` days before ``as_of``
    (``0 <= age < days``) sets bit ``top_bit - age``; the low 32 bits are kept.

    Each date's bit is ORed in, so repeated dates do not carry into other bits.
    """
    def step(acc: Column, d: Column) -> Column:
        age = F.datediff(as_of, d)
        bit = F.lit(top_bit) - age
        keep = (age >= 0) & (age < days) & (bit >= 0) & (bit < 63)
        return acc.bitwiseOR(F.when(keep, _pow2(bit)).otherwise(F.lit(0).cast("bigint")))

    return low_bits(F.aggregate(dates, F.lit(0).cast("bigint"), step))


def datelist_weight_sum(dates: Column, as_of: Column, first: Column, top_bit: int) -> Column:
    """Arithmetic sum of ``2^(top_bit - age)`` over dates in ``[first, as_of]``.

    Unlike :func:`datelist_mask` the weights are added, so the caller can sum
    them over several rows and wrap with :func:`low_bits`.
    """
    def step(acc: Column, d: Column) -> Column:
        age = F.datediff(as_of, d)
        keep = (d >= first) & (d <= as_of) & (F.lit(top_bit) - age >= 0)
        return acc + F.when(keep, _pow2(F.lit(top_bit) - age)).otherwise(F.lit(0).cast("bigint"))

    return F.aggregate(dates, F.lit(0).cast("bigint"), step)


def low_bits(value: Column, width: int = 32) -> Column:
    """``value`` modulo ``2^width``, as a non-negative long."""
    return value.bitwiseAND(F.lit((1 << width) - 1).cast("bigint"))


def bits_string(value: Column, width: int = 32) -> Column:
    """Zero-padded binary text of ``value``, most significant bit first."""
    return F.lpad(F.bin(value), width, "0")
