"""Batch readers for tables, SQL queries and files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """A Parquet table; naming columns lets the scan read only those."""
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def read_query(spark: SparkSession, query: str, views: dict[str, DataFrame],
               args: dict | None = None) -> DataFrame:
    """Rows of a SQL query over named inputs.

    The query names each input as ``{name}``; Spark binds the DataFrames
    under private view names, so no view of the caller's session is
    replaced.  ``args`` binds named parameters (``:lo``) so values never
    enter the SQL text.  The query goes through the same optimizer as
    DataFrame code, so its filters, projection and limit reach the scans.
    """
    return spark.sql(query, args=args or None, **views)


def read_json_lines(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Text files with one JSON record per line, typed by ``schema``."""
    return spark.read.schema(schema).json(path)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files as one row per line (``value``), with the file they came from; only a line feed ends a line."""
    from pyspark.sql import functions as F
    return spark.read.text(path, lineSep="\n").withColumn("file_name", F.col("_metadata.file_name"))


def read_json_documents(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """A folder of whole-file (multi-line) JSON documents, read in parallel.

    Each file may hold one object or an array of objects; every object
    becomes one row.
    """
    return (spark.read.schema(schema).option("multiLine", True)
            .option("recursiveFileLookup", True).json(path))


def read_csv(spark: SparkSession, path: str, schema: StructType | str,
             header: bool = True) -> DataFrame:
    """CSV with a header row skipped, read as a distributed scan.

    Doubled quotes inside quoted fields are read as one quote.
    """
    return (spark.read.schema(schema)
            .options(header=header, escape='"', multiLine=True, mode="FAILFAST",
                     ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
            .csv(path))


def from_records(spark: SparkSession, rows: list, schema: StructType | str) -> DataFrame:
    """A small table from literal rows."""
    return spark.createDataFrame(rows, schema)


def split_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files as ``file, file_name, block, place, line``; large files are read by several tasks.

    ``place`` ascends along the lines of a block (one task's part of a file);
    ``line_numbers`` turns both into line numbers.  Only a line feed ends a line.
    """
    from pyspark.sql import functions as F
    # The cores at hand decide how files are cut; two reads of one folder must cut them alike.
    setting = "spark.sql.files.minPartitionNum"
    if spark.conf.get(setting, None) is None:
        spark.conf.set(setting, spark.sparkContext.defaultParallelism)
    return spark.read.option("recursiveFileLookup", True).text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("line"))


def line_numbers(lines: DataFrame, wanted: DataFrame) -> DataFrame:
    """Add the exact 1-based ``line_no`` to ``wanted``, some rows of the ``split_lines`` in ``lines``.

    Lines are counted per block, and the blocks before one are added up.
    """
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("file", "block").agg(F.min("place").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    blocks = blocks.select("file", "block", "_first", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_before"))
    numbered = wanted.join(blocks, ["file", "block"])
    return numbered.withColumn("line_no", F.col("place") - F.col("_first") + F.col("_before") + 1).drop("_first", "_before")


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files as ``file_name, line_no, line``; a CR before the line feed stays part of its line."""
    lines = split_lines(spark, path)
    return line_numbers(lines, lines).select("file_name", "line_no", "line")


def read_jdbc(spark: SparkSession, url: str, query: str, properties: dict | None = None,
              partition_column: str | None = None, lower: int | None = None,
              upper: int | None = None, partitions: int | None = None) -> DataFrame:
    """Rows of a query run by an external database over JDBC.

    With a numeric ``partition_column`` and bounds the read is split into
    ``partitions`` parallel range queries instead of one connection.
    """
    reader = spark.read.format("jdbc").option("url", url)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column:
        reader = (reader.option("dbtable", f"({query}) AS q")
                  .option("partitionColumn", partition_column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", partitions))
    else:
        reader = reader.option("query", query)
    return reader.load()
