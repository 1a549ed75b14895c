"""Ingest source files into the data directory as the Parquet datasets that reports read."""

from collections.abc import Callable
from functools import partial
from posixpath import basename

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.sources import csv_files, json_files, schemas
from starloom.sources.datasets import DATASETS, dataset_path
from starloom.sources.delivery import record_number


def _read_tree(spark: SparkSession, root: str) -> DataFrame:
    """Read raw lines, prefixing file paths with the root directory name, such as ``log_data/``."""
    prefix = F.lit(f"{basename(root.rstrip('/'))}/")
    return json_files.read_lines(spark, root).withColumn(
        "file_path", F.concat(prefix, "file_path")
    )


READERS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "activity_log": json_files.read_events,
    "song_catalog": json_files.read_songs,
    "log_lines": _read_tree,
    "song_files": _read_tree,
    "price_paid_headers": csv_files.read_dictionary,
    "region_names": csv_files.read_region_names,
}
LARGE_CSV_READERS: dict[str, Callable[..., DataFrame]] = {
    "event_export": csv_files.read_event_export,
    "price_paid": partial(csv_files.read_csv, names=list(schemas.PRICE_PAID)),
    "price_paid_monthly": csv_files.read_releases,
    "postcode_grid": csv_files.read_postcode_grid,
    "postcode_grid_next": csv_files.read_postcode_grid,
}


def archive_source(
    spark: SparkSession,
    *,
    dataset: str,
    path: str,
    data_dir: str,
    line_breaks: bool = False,
) -> None:
    """Write all source records to a new dataset, generating record numbers if they are missing."""
    if dataset in LARGE_CSV_READERS:
        df = LARGE_CSV_READERS[dataset](spark, path, line_breaks=line_breaks)
    else:
        df = READERS[dataset](spark, path)
    if "record_no" in DATASETS[dataset]:
        has_record_no = "record_no" in df.columns
        record_no = (
            record_number() if has_record_no else F.monotonically_increasing_id()
        )
        df = df.withColumn("record_no", record_no)
    df.select(*DATASETS[dataset]).write.parquet(dataset_path(data_dir, dataset))
