"""Read raw source datasets, stored in a data folder as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from starloom.sources import schemas
from starloom.sources.delivery import file_stream_reader

_RECORD_NO = {"record_no": "bigint"}

DATASETS = {
    "activity_log": {**schemas.ARRIVAL, **schemas.EVENT},
    "song_catalog": {**_RECORD_NO, **schemas.SONG},
    "log_lines": {**_RECORD_NO, **schemas.RAW_LINE},
    "song_files": {**_RECORD_NO, **schemas.RAW_LINE},
    "event_export": {**schemas.ARRIVAL, **schemas.EXPORTED_EVENT},
    "price_paid": schemas.PRICE_PAID,
    "price_paid_monthly": {"release_date": "date", **_RECORD_NO, **schemas.PRICE_PAID},
    "price_paid_headers": {"column_no": "bigint", "data_item": "string"},
    "postcode_grid": schemas.POSTCODE_GRID,
    "postcode_grid_next": schemas.POSTCODE_GRID,
    "region_names": {"line_no": "bigint", **schemas.REGION_NAME},
}


def dataset_path(data_dir: str, name: str) -> str:
    """Return the path of a dataset, which may be a single file or a folder."""
    return f"{data_dir}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset with its declared schema to avoid a schema inference job."""
    return spark.read.schema(schemas.ddl(DATASETS[name])).parquet(
        dataset_path(data_dir, name)
    )


def stream_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset's files as a stream."""
    # The file stream source treats a plain path as a folder. A glob also matches a single file.
    glob_pattern = dataset_path(data_dir, "{" + name + "}")
    return (
        file_stream_reader(spark)
        .schema(schemas.ddl(DATASETS[name]))
        .parquet(glob_pattern)
    )
