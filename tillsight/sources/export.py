"""CSV export of report results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.ranking import with_global_index


def export_csv(df: DataFrame, path: str, order: list[str] | None = None) -> str:
    """Write ``df`` as one comma-separated file with a header row and no index column.

    NULL and empty text become an empty field; fields holding a comma, a quote or a line break are
    quoted with inner quotes doubled; white space is kept as it is. Rows are sorted by the ``order``
    columns, NULL first, inside the task that writes them. A single file is the download format, so
    that last step runs in one task; everything before it stays parallel. Returns the file path.
    """
    one = df.repartition(1).sortWithinPartitions(*order) if order else df.coalesce(1)
    (one.write.mode("errorifexists")
     .option("header", True)
     .option("sep", ",")
     .option("quote", '"')
     .option("escape", '"')
     .option("nullValue", "")
     .option("emptyValue", "")
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .option("dateFormat", "yyyy-MM-dd")
     .option("lineSep", "\n")
     .option("encoding", "UTF-8")
     .csv(path))
    return path


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of the text files under ``path``, numbered from 1 in the order of file names and lines.

    Numbering uses a range-partitioned position index, so a large file is numbered in
    parallel.
    """
    raw = spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_block"))
    order = [F.col("_file"), F.col("_block"), F.col("_pos")]
    indexed = with_global_index(raw.withColumn("_pos", F.monotonically_increasing_id()), order, "_index")
    return indexed.select((F.col("_index") + 1).alias("lineno"), F.col("value").alias("line")).orderBy("lineno")
