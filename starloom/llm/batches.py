"""Utilities for processing Arrow batches of text with NumPy on the executors."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import starloom
from starloom.sources.filesystem import Folder
from starloom.workspace import run_folder

SLICE_BYTES = 1 << 20

_ROW_BYTES = 64
_shipped_app_ids: set[str] = set()


def map_batches(df: DataFrame, func: Callable, schema: str, **kwargs) -> DataFrame:
    """Apply ``func(batches, **kwargs)`` to the Arrow batches of each partition."""
    ship_package(df.sparkSession)
    return df.mapInArrow(partial(func, **kwargs), schema)


def make_arrow_udf(
    spark: SparkSession, func: Callable, return_type: str
) -> Callable[..., Column]:
    """Create a UDF from a function that maps Arrow arrays to an array of ``return_type``."""
    ship_package(spark)
    return F.arrow_udf(func, return_type)


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so they do not need it installed."""
    sc = spark.sparkContext
    package_dir = Path(starloom.__file__).parent
    if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    folder = Folder(spark, run_folder(spark, "package"))
    zip_name = f"{folder.location.rpartition('/')[2]}.zip"
    folder.create_bytes(zip_name, zip_buffer.getvalue())
    sc.addPyFile(f"{folder.location}/{zip_name}")
    _shipped_app_ids.add(sc.applicationId)


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-qualified location to a PyArrow filesystem and path for use in a task."""
    if location.startswith(("file:", "/")):
        return fs.LocalFileSystem(use_mmap=True), location.removeprefix("file:")
    return fs.FileSystem.from_uri(location.replace("s3a://", "s3://", 1))


def split_ranges_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> list[slice]:
    """Split rows into ranges of about ``max_bytes`` of text to bound memory use per range."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES
    boundaries = np.flatnonzero(np.diff(np.cumsum(sizes) // max_bytes)) + 1
    return [
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(texts)])
    ]


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice each batch by applying :func:`split_ranges_by_bytes` to its ``text`` column."""
    for batch in batches:
        if len(batch):
            yield from (
                batch[row_range]
                for row_range in split_ranges_by_bytes(batch["text"], max_bytes)
            )


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated values of all lists and their offsets, treating nulls as empty."""
    sizes = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lists.flatten().to_numpy(), sizes_to_offsets(sizes)


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array without copying the bytes. Inverse of :func:`flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from values and offsets. Inverse of :func:`flatten_lists`."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
