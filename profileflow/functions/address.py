"""The producer's address text, built from five location parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_address(
    number: Column, street: Column, city: Column, state: Column, country: Column, null_text: str = "None"
) -> Column:
    """``{number}  {street} {city},  {state}, {country}``, with `null_text` for a null part.

    The spacing is deliberate and kept exactly: two spaces after the number, no
    comma before the city, two spaces before the state.
    """
    parts = [F.coalesce(p.cast("string"), F.lit(null_text)) for p in (number, street, city, state, country)]
    return F.concat(
        parts[0], F.lit("  "), parts[1], F.lit(" "), parts[2], F.lit(",  "), parts[3], F.lit(", "), parts[4]
    )
