"""Column expressions shared by the operators.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from order_advisor.functions.dates import (
    days_between,
    iso_weekday,
    parse_iso_date,
    parse_yyyymmdd,
)
from order_advisor.functions.keys import (
    customer_key,
    pad_code,
    sku_from_product_key,
)
from order_advisor.functions.text import apply_aliases, clean_label

__all__ = [
    "apply_aliases",
    "clean_label",
    "customer_key",
    "days_between",
    "iso_weekday",
    "pad_code",
    "parse_iso_date",
    "parse_yyyymmdd",
    "sku_from_product_key",
]
