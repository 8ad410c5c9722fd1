"""Parsing the ';'-separated product catalog export.

The export has a header line ``"productid";"productname";"category";"price"``, then one
product per line: a bare integer id, a double-quoted name, a double-quoted category and a
bare decimal price. Inside quotes ``;`` is literal and ``""`` stands for one quote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.schema import MONEY

# One catalog line: id; "name"; "category"; price, with optional trailing spaces.
_QUOTED = r'"([^"]*+(?:""[^"]*+)*+)"'
LINE_PATTERN = rf'^(-?[0-9]+);{_QUOTED};{_QUOTED};(-?[0-9]+(?:\.[0-9]{{1,2}})?) *\z'


def _unquote(c):
    return F.regexp_replace(c, '""', '"')


def parse_catalog_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split catalog lines (``lineno``, ``line``) into typed products and malformed lines.

    Returns ``(products, malformed)``. Line 1 (the header) and empty lines give neither.
    A line parses when it has exactly the four fields, an integer id and a price with at
    most 2 decimals (a leading minus is allowed). Malformed lines keep their number and
    text so they can be reported; they never stop the read.
    """
    body = lines.where((F.col("lineno") > 1) & (F.length("line") > 0))
    matched = body.withColumn("_ok", F.col("line").rlike(LINE_PATTERN))
    fields = matched.where("_ok").select(
        "lineno",
        F.regexp_extract("line", LINE_PATTERN, 1).try_cast("long").alias("productid"),
        _unquote(F.regexp_extract("line", LINE_PATTERN, 2)).alias("productname"),
        _unquote(F.regexp_extract("line", LINE_PATTERN, 3)).alias("category"),
        F.regexp_extract("line", LINE_PATTERN, 4).try_cast(MONEY).alias("price"))
    products = fields.where(F.col("productid").isNotNull() & F.col("price").isNotNull())
    malformed = (matched.where(~F.col("_ok")).select("lineno", "line")
                 .unionByName(fields.where(F.col("productid").isNull() | F.col("price").isNull())
                              .select("lineno").join(body, "lineno").select("lineno", "line")))
    return products, malformed


def read_catalog_export(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Parse a catalog export file; see ``parse_catalog_lines``."""
    from tillsight.sources.export import read_lines
    return parse_catalog_lines(read_lines(spark, path))
