"""Column-expression helpers.  Everything here builds Catalyst expressions; nothing runs Python per row."""

from tickpanel.functions.exprs import (
    argmax3_label,
    clip,
    nan_to_null,
    normal_cdf,
    positive,
    prep_text,
    quarter_end,
    safe_div,
    softmax3,
    three_class,
    utc_date,
    utc_micros,
)

__all__ = [
    "argmax3_label",
    "clip",
    "nan_to_null",
    "normal_cdf",
    "positive",
    "prep_text",
    "quarter_end",
    "safe_div",
    "softmax3",
    "three_class",
    "utc_date",
    "utc_micros",
]
