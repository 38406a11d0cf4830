"""Business keys: the composite customer key, SKU codes and padded export codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pad_code(code: Column, width: int) -> Column:
    """Zero-pad an integer code to at least ``width`` digits; wider codes are kept whole.

    ``lpad`` alone would cut a three-digit branch to two digits, so it only pads
    codes shorter than ``width``.
    """
    text = code.cast("string")
    return F.when(F.length(text) >= F.lit(width), text).otherwise(F.lpad(text, width, "0"))


def customer_key(country: str, company: Column, customer_code: Column) -> Column:
    """``<country>|<company as 4 digits>|<customer code>``; null when a part is null."""
    return F.concat(F.lit(f"{country}|"), pad_code(company, 4), F.lit("|"), customer_code.cast("string"))


def sku_from_product_key(product_key: Column) -> Column:
    """The SKU is the last ``|`` token of the product key; null when it is not an integer."""
    token = F.substring_index(product_key, "|", -1)
    return F.when(token.rlike(r"^[0-9]+$"), token.try_cast("int"))
