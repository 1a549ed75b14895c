"""Ingestion helpers for the arrival date and order of source records."""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

# Daily logs and monthly releases have a date in the file name, e.g. 2018-11-01-events.json.
FILE_DATE_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Maximum input bytes per micro-batch when a stream processes a backlog.
MICRO_BATCH_BYTES = 256 * 2**30


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader that picks up every new file, regardless of its modification time."""
    return spark.readStream.options(
        maxBytesPerTrigger=MICRO_BATCH_BYTES, maxFileAge="36500d"
    )


def file_date() -> Column:
    """Extract the date from the source file's name, or else its parent folder's; null if absent."""
    folder_and_name = F.substring_index("_metadata.file_path", "/", -2)
    names = (F.col("_metadata.file_name"), folder_and_name)
    date_strings = (F.regexp_substr(name, F.lit(FILE_DATE_PATTERN)) for name in names)
    return F.coalesce(*date_strings).try_cast("date")


def record_number() -> Column:
    """Return the source's ``record_no``, or else a unique ID increasing in each task's read order.

    Must be evaluated before any shuffle. Spark cannot generate these IDs on a streaming DataFrame,
    so streaming jobs apply this to each micro-batch.
    """
    return F.coalesce("record_no", F.monotonically_increasing_id())
