"""Label cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space stripped from labels: the characters of Java's \s.
WHITE_SPACE = " \t\n\u000b\f\r"


def clean_label(label: Column) -> Column:
    """Strip leading and trailing white space (spaces, tabs); an empty label becomes null.

    Spark's one-argument ``trim`` only removes spaces, so the characters are given.
    """
    return F.nullif(F.trim(label, F.lit(WHITE_SPACE)), F.lit(""))


def apply_aliases(label: Column, aliases: dict[str, str]) -> Column:
    """Replace whole labels that have another accepted spelling."""
    if not aliases:
        return label
    mapping = F.create_map(*[F.lit(x) for kv in aliases.items() for x in kv])
    return F.coalesce(F.try_element_at(mapping, label), label)
