"""Column expressions and small DataFrame helpers shared by the operators."""

from starmart.functions.columns import (
    ascending_nulls_first,
    decimal_quotient,
    key_text,
    latest_by,
    priced,
    top_k,
    uniform_draw,
)
from starmart.functions.keys import flag_keys

__all__ = [
    "ascending_nulls_first",
    "decimal_quotient",
    "flag_keys",
    "key_text",
    "latest_by",
    "priced",
    "top_k",
    "uniform_draw",
]
