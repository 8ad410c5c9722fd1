"""Column helpers shared by the corpus operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.session import ensure_checkpoint_dir

# A word is a run of anything but the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]++"

# Rows up to which a lookup table may be broadcast; larger ones are joined by shuffle.
BROADCAST_ROWS = 50_000


def count_words(text: Column) -> Column:
    """Number of words of a text; a NULL text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as compressed Parquet in the shared checkpoint folder, for rows with whole texts."""
    path = f"{ensure_checkpoint_dir(df.sparkSession)}/corpus-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_lookup(rows: DataFrame, lookup: DataFrame, condition: Column, how: str = "inner",
                rows_bound: int = BROADCAST_ROWS) -> DataFrame:
    """Join a large table to a lookup table, which is broadcast only if counting proves it small."""
    small = lookup.limit(rows_bound + 1).count() <= rows_bound
    return rows.join(F.broadcast(lookup) if small else lookup, condition, how)
