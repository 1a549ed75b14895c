"""Read and write a corpus as flat files of token ids that a training job can memory-map.

Each shard stores a range of documents in three files:

- ``<name>.bin``: the token ids, as little-endian uint16, or uint32 if the ids require it.
- ``<name>.idx``: each document's start offset, followed by the last one's end offset, as uint64.
- ``<name>.docs``: the ``doc_id`` of each document, as an Arrow stream.

The Parquet table ``manifest`` lists the shards in order. A shard's ``base``, its global token
offset, is a prefix sum over that list, so no task waits for another. Each task attempt writes
uniquely named files and only those listed in the manifest are read, so retries after an executor
failure are safe.
"""

import json
import uuid
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starloom.llm.batches import (
    to_binary_array,
    resolve_filesystem,
    flatten_bytes,
    flatten_lists,
    to_list_array,
    map_batches,
    sizes_to_offsets,
    slice_text_batches,
)
from starloom.llm.corpus import DOC_KEY, with_doc_key
from starloom.llm.text_runs import (
    RunCache,
    find_split_points,
    read_tokenizer,
    require_byte_level,
)
from starloom.sources.filesystem import Folder, require_absent

_MANIFEST = "manifest"
_SHARD_SCHEMA = "shard int, name string, id_bytes int, n_docs bigint, n_tokens bigint"
_OFFSET_DTYPE = np.dtype("<u8")
_SLICE_BYTES = 6 << 20
_RUNS_PER_CALL = 64


def write_token_files(
    docs: DataFrame,
    location: str,
    *,
    tokenizer_path: str | None = None,
    end_id: int = 0,
    shards: int | None = None,
) -> None:
    """Tokenize each full text, append ``end_id``, and write the ids in ascending ``doc_id`` order.

    A null or empty text produces only ``end_id``. Null document ids sort last, duplicate rows are
    preserved, and a hash of the text breaks ties between rows that share an id. Other columns are
    not read, and empty input produces an empty manifest. ``location`` must not already contain a
    manifest.
    """
    spark = docs.sparkSession
    require_absent(spark, location, [_MANIFEST])
    folder = Folder(spark, location)
    folder.create()
    encoder = spark.sparkContext.broadcast(
        _LibraryEncoder(read_tokenizer(tokenizer_path))
    )

    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = with_doc_key(docs).select(*DOC_KEY, "doc_id", "text")
    sorted_texts = texts.repartitionByRange(shards, *DOC_KEY).sortWithinPartitions(
        *DOC_KEY
    )
    shard_metadata = map_batches(
        sorted_texts,
        _write_shard,
        _SHARD_SCHEMA,
        location=folder.location,
        encoder=encoder,
        end_id=end_id,
    )
    cumulative_tokens = F.sum("n_tokens").over(Window.orderBy("shard"))
    manifest = shard_metadata.withColumn("base", cumulative_tokens - F.col("n_tokens"))
    manifest.write.parquet(f"{folder.location}/{_MANIFEST}")


def read_manifest(spark: SparkSession, location: str) -> DataFrame:
    """Read each shard's number, ``name``, ``id_bytes``, ``n_docs``, ``n_tokens`` and ``base``."""
    return spark.read.schema(f"{_SHARD_SCHEMA}, base bigint").parquet(
        f"{location}/{_MANIFEST}"
    )


def read_token_files(
    spark: SparkSession, location: str, *, packed: bool = False
) -> DataFrame:
    """Read each document's ``doc_id``, global ``start`` offset, ``n_tokens`` and ``token_ids``.

    ``token_ids`` is an array, or a binary column of little-endian uint32 values if ``packed``.
    """
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ids_type = "binary" if packed else "array<int>"
    return map_batches(
        read_manifest(spark, location).repartition(n_partitions),
        _read_shards,
        f"doc_id bigint, start bigint, n_tokens bigint, token_ids {ids_type}",
        location=Folder(spark, location).location,
        packed=packed,
    )


class _LibraryEncoder:
    """Encodes distinct runs of text with the ``tokenizers`` library."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        require_byte_level(config)
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        vocab = config["model"]["vocab"] | added_tokens
        self._definition = tokenizer_json
        self.token_sizes = np.zeros(max(vocab.values()) + 1, np.int64)
        self.token_sizes[list(vocab.values())] = [len(token) for token in vocab]

    @cached_property
    def cache(self) -> RunCache:
        return RunCache(self._encode_runs)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _encode_runs(self, runs: pa.Array) -> pa.ListArray:
        """Return the token ids of each run.

        Adjacent runs that meet at a valid split point are concatenated into one tokenizer call.
        Token byte lengths are then used to split the ids back into runs.
        """
        data, offsets = flatten_bytes(runs)
        is_chunk_boundary = ~find_split_points(data)[offsets] | (
            np.arange(len(offsets)) % _RUNS_PER_CALL == 0
        )
        chunks = (
            to_binary_array(data, offsets[is_chunk_boundary])
            .view(pa.string())
            .to_pylist()
        )
        # Encode one text per call so the library only uses the task's own core.
        encoded = (
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in chunks
        )
        ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        return to_list_array(
            ids, np.searchsorted(sizes_to_offsets(self.token_sizes[ids]), offsets)
        )


def _write_shard(
    batches: Iterable[pa.RecordBatch], location: str, encoder: Broadcast, end_id: int
) -> Iterator[pa.RecordBatch]:
    slices = slice_text_batches(batches, _SLICE_BYTES)
    if (first_batch := next(slices, None)) is None:
        return
    fs, root = resolve_filesystem(location)
    shard_id = TaskContext.get().partitionId()
    name = f"shard-{shard_id:06}-{uuid.uuid4().hex}"
    id_bytes = 2 if max(len(encoder.value.token_sizes) - 1, end_id) < 2**16 else 4
    n_docs = n_tokens = 0
    with (
        fs.open_output_stream(f"{root}/{name}.bin") as ids_file,
        fs.open_output_stream(f"{root}/{name}.idx") as offsets_file,
        fs.open_output_stream(f"{root}/{name}.docs") as docs_file,
        pa.ipc.new_stream(
            docs_file, first_batch.select(["doc_id"]).schema
        ) as doc_id_writer,
    ):
        offsets_file.write(np.zeros(1, _OFFSET_DTYPE))
        for batch in chain([first_batch], slices):
            ids, offsets = flatten_lists(encoder.value.cache.encode(batch["text"]))
            end_offsets = n_tokens + np.cumsum(np.diff(offsets) + 1)
            ids_file.write(np.insert(ids.astype(f"<u{id_bytes}"), offsets[1:], end_id))
            offsets_file.write(end_offsets.astype(_OFFSET_DTYPE))
            doc_id_writer.write_batch(batch.select(["doc_id"]))
            n_docs, n_tokens = n_docs + len(batch), int(end_offsets[-1])
    yield pa.record_batch(
        {
            "shard": pa.array([shard_id], pa.int32()),
            "name": [name],
            "id_bytes": pa.array([id_bytes], pa.int32()),
            "n_docs": [n_docs],
            "n_tokens": [n_tokens],
        }
    )


def _read_shards(
    batches: Iterable[pa.RecordBatch], location: str, packed: bool
) -> Iterator[pa.RecordBatch]:
    """Read shards, using memory mapping on a mounted file system and range reads elsewhere."""
    fs, root = resolve_filesystem(location)
    for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
        path = f"{root}/{shard['name']}"
        id_dtype = np.dtype(f"<u{shard['id_bytes']}")
        with (
            fs.open_input_file(f"{path}.bin") as ids_file,
            fs.open_input_file(f"{path}.idx") as offsets_file,
            fs.open_input_file(f"{path}.docs") as docs_file,
        ):
            docs_read = 0
            for docs in pa.ipc.open_stream(docs_file):
                offsets = _read_array_range(
                    offsets_file, _OFFSET_DTYPE, docs_read, docs_read + len(docs) + 1
                ).astype(np.int64)
                ids = _read_array_range(
                    ids_file, id_dtype, offsets[0], offsets[-1]
                ).astype("<i4")
                local_offsets = offsets - offsets[0]
                token_ids = (
                    to_binary_array(ids, 4 * local_offsets)
                    if packed
                    else to_list_array(ids, local_offsets)
                )
                yield pa.record_batch(
                    {
                        "doc_id": docs["doc_id"],
                        "start": shard["base"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "token_ids": token_ids,
                    }
                )
                docs_read += len(docs)


def _read_array_range(
    file: pa.NativeFile, dtype: np.dtype, start: int, stop: int
) -> np.ndarray:
    file.seek(start * dtype.itemsize)
    buffer = file.read_buffer((stop - start) * dtype.itemsize)
    return np.frombuffer(buffer, dtype, stop - start)
