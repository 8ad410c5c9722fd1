"""Display formatting of report columns for export: money, percent and day counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Display formats: whole dollars "$1,234", cents "$12.34", thousands "$1.2k",
# percent "12.5%" and days "200d".
FORMATS = ("dollars", "cents", "thousands", "percent", "days")


def format_value(c: Column, kind: str) -> Column:
    """Text form of a numeric column in one of ``FORMATS``; NULL stays NULL."""
    x = c.cast("double")
    texts = {
        "dollars": F.concat(F.lit("$"), F.format_number(F.bround(x, 0), 0)),
        "cents": F.concat(F.lit("$"), F.format_number(x, 2)),
        "thousands": F.concat(F.lit("$"), F.format_string("%.1f", x / 1000.0), F.lit("k")),
        "percent": F.concat(F.format_string("%.1f", x), F.lit("%")),
        "days": F.concat(F.format_string("%.0f", x), F.lit("d")),
    }
    if kind not in texts:
        raise ValueError(f"unknown format {kind!r}; use one of {', '.join(FORMATS)}")
    return F.when(x.isNotNull(), texts[kind])


def format_report(df: DataFrame, formats: dict[str, str] | None = None,
                  headers: dict[str, str] | None = None) -> DataFrame:
    """Turn the chosen columns into display text and rename columns to display headers.

    Columns not named in ``formats`` keep their values; the row order is kept.
    """
    formats = formats or {}
    cols = [format_value(F.col(name), formats[name]).alias(name) if name in formats else F.col(name)
            for name in df.columns]
    out = df.select(*cols)
    return out.withColumnsRenamed(headers) if headers else out
