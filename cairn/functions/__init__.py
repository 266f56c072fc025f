"""Column expressions shared by the operators. All are Spark built-ins, so
they stay inside whole-stage code generation."""

from cairn.functions.expressions import (
    QUALITY_BANDS,
    bits_string,
    changed,
    datelist_mask,
    datelist_weight_sum,
    empty_array,
    low_bits,
    quality_class,
)

__all__ = [
    "QUALITY_BANDS", "bits_string", "changed", "datelist_mask",
    "datelist_weight_sum", "empty_array", "low_bits", "quality_class",
]
