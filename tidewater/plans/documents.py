"""Reading folders of whole-file JSON documents of questions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.schemas import QUESTION_DOCUMENT
from tidewater.session import prepare_session
from tidewater.sources.tables import read_json_documents

# Layout of creation_date in question documents: ISO text, optional fraction,
# zone as 'Z' or an offset.
DOCUMENT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"


def read_question_documents_from(spark: SparkSession, folder: str) -> DataFrame:
    """Questions from a folder of multi-line JSON documents, typed.

    Files are read in parallel, one document per file; a document may hold
    one object or an array of objects.  creation_date is parsed as UTC.
    """
    prepare_session(spark)
    docs = read_json_documents(spark, folder, QUESTION_DOCUMENT)
    return docs.select(
        "id", "title", "view_count",
        F.try_to_timestamp("creation_date", F.lit(DOCUMENT_TIME_FORMAT)).alias("creation_date"),
        "tags")
