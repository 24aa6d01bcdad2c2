"""Jobs over JSON-lines export files of posts.

Each physical line should hold one JSON object.  Blank lines, cut-off JSON
and lines without the wanted key are quarantined with their file name and
line number, and never counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.messages import has_key, with_fields
from tidewater.operators.windows import windowed_count
from tidewater.plans.common import load
from tidewater.sources.tables import line_numbers, split_lines

EXPORT_FIELDS = ["id", "creation_date"]
HOUR = 3600
# creation_date layouts counted by the hourly job: seconds with an optional
# fraction of one to six digits, no zone.
EXPORT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?$"


def parse_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add ``valid``, ``fields`` (map) and the export fields as text to text lines.

    A line is valid when it is one JSON object, surrounding white space
    (a trailing CR included) allowed; ``\\u`` escapes decode to characters.
    """
    staged = with_fields(lines, line)
    staged = staged.withColumn("valid", F.col("fields").isNotNull())
    return staged.select(*staged.columns, *[F.col("fields")[f].alias(f) for f in EXPORT_FIELDS])


def _parsed_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_lines(load(spark, data_dir, "export_lines", ["file_name", "line_no", "line"]))


def parse_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line: file, line number, id and creation_date texts, and validity."""
    return _parsed_exports(spark, data_dir).select("file_name", "line_no", "id",
                                                   "creation_date", "valid")


PARSED_EXPORT_LINES_WITH = """
WITH lines AS (
  SELECT file_name, line_no, line, json_valid(line) AND try(json_type(line)) = 'OBJECT' AS valid
  FROM export_lines
), parsed AS (
  SELECT *, CASE WHEN valid THEN try(json_extract_string(line, '$.id')) END AS id,
            CASE WHEN valid THEN try(json_extract_string(line, '$.creation_date')) END AS creation_date,
            CASE WHEN valid THEN try(json_exists(line, '$.creation_date')) END AS has_creation_date
  FROM lines
)"""

PARSE_EXPORT_LINES_SQL = PARSED_EXPORT_LINES_WITH + """
SELECT file_name, line_no, id, creation_date, coalesce(valid, false) AS valid FROM parsed
"""


def histogram_of_files(spark: SparkSession, folder: str, quarantine: str) -> DataFrame:
    """Counted lines per raw creation_date text of a folder of JSON-lines export files.

    Lines that are not one JSON object, or lack the creation_date key, are
    appended to ``quarantine`` with their file name, line number and reason.
    """
    lines = split_lines(spark, folder)
    parsed = parse_lines(lines)
    counted = F.col("valid") & has_key("creation_date")
    reason = F.when(~F.col("valid"), F.lit("malformed")).otherwise(F.lit("missing_creation_date"))
    bad = parsed.where(~counted).select("file", "file_name", "block", "place", reason.alias("reason"), "line")
    line_numbers(lines, bad).select("file_name", "line_no", "reason", "line").write.mode("append").parquet(quarantine)
    return parsed.where(counted).groupBy("creation_date").agg(F.count(F.lit(1)).alias("record_count"))


def export_records_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counted lines per hour of creation time written at hour, second or microsecond precision."""
    parsed = _parsed_exports(spark, data_dir).where(F.col("valid"))
    text = F.col("creation_date")
    created = F.when(text.rlike(EXPORT_TIME_PATTERN),
                     F.try_to_timestamp(F.concat(text, F.lit("Z")),
                                        F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]X")))
    timed = parsed.select(created.alias("created")).where(F.col("created").isNotNull())
    return windowed_count(timed, "created", HOUR, name="record_count")


EXPORT_RECORDS_PER_HOUR_SQL = PARSED_EXPORT_LINES_WITH + r"""
, timed AS (
  SELECT timezone('UTC', try_strptime(creation_date, ['%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S']))
           AS created
  FROM parsed
  WHERE valid AND regexp_full_match(creation_date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
)
SELECT to_timestamp(floor(epoch_us(created) / 3600000000) * 3600) AS window_start,
       to_timestamp(floor(epoch_us(created) / 3600000000) * 3600) + INTERVAL 1 HOUR AS window_end,
       count(*) AS record_count
FROM timed WHERE created IS NOT NULL GROUP BY ALL
"""
