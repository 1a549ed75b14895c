"""Arrays and priority queues that spill to shared storage when they exceed a memory limit."""

from __future__ import annotations

import itertools
import uuid
import weakref
from collections import deque
from collections.abc import Iterable, Iterator

import numpy as np

from starloom.llm.batches import resolve_filesystem

# Estimated memory per row of a block, including the temporary arrays used to process it.
_WORKING_BYTES_PER_ROW = 256


class SpillContext:
    """A task attempt's spill directory under ``location``, deleted when the ``with`` block exits.

    Each buffer and queue keeps up to ``memory_bytes`` in memory and processes rows in blocks of
    ``block_rows``.
    """

    def __init__(self, location: str, memory_bytes: int):
        self.files, root = resolve_filesystem(location)
        self.memory_bytes = memory_bytes
        self.block_rows = max(memory_bytes // _WORKING_BYTES_PER_ROW, 2)
        self.files_made = 0
        self._folder = f"{root}/{uuid.uuid4().hex}"
        self._open = True

    def __enter__(self) -> SpillContext:
        return self

    def __exit__(self, *_) -> None:
        self._open = False
        if self.files_made:
            self.files.delete_dir(self._folder)

    def new_file(self, owner: object) -> str:
        """Return a path for a spill file that is deleted when ``owner`` is garbage collected."""
        self.files.create_dir(self._folder)
        self.files_made += 1
        path = f"{self._folder}/{self.files_made}"
        weakref.finalize(owner, self._remove, path)
        return path

    def _remove(self, path: str) -> None:
        if self._open:
            self.files.delete_file(path)


class SpillableBuffer:
    """Concatenated blocks of rows, kept in memory if they fit and otherwise spilled to a file."""

    def __init__(self, spill: SpillContext, blocks: Iterable[np.ndarray]):
        self._block_rows = spill.block_rows
        blocks, buffered, n_bytes = iter(blocks), [], 0
        while (
            n_bytes <= spill.memory_bytes and (block := next(blocks, None)) is not None
        ):
            buffered.append(block)
            n_bytes += block.nbytes
        if n_bytes <= spill.memory_bytes:
            self._rows = np.concatenate(buffered) if buffered else np.empty(0, np.int64)
            self._file, self._length = None, len(self._rows)
            return
        path = spill.new_file(self)
        self._rows = buffered[0][:0].copy()
        self._length = 0
        with spill.files.open_output_stream(path, buffer_size=1 << 20) as stream:
            for block in itertools.chain(buffered, blocks):
                stream.write(block.tobytes())
                self._length += len(block)
        self._file = spill.files.open_input_file(path)

    def __len__(self) -> int:
        return self._length

    def read(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Return a read-only range of rows, memory-mapped if spilled to a mounted file system."""
        stop = self._length if stop is None else min(stop, self._length)
        if self._file is None:
            return self._rows[start:stop]
        row_bytes = self._file.size() // self._length
        self._file.seek(start * row_bytes)
        buffer = self._file.read_buffer((stop - start) * row_bytes)
        return np.frombuffer(buffer, self._rows.dtype).reshape(
            -1, *self._rows.shape[1:]
        )

    def backwards(self) -> Iterator[np.ndarray]:
        """Yield copies of all rows in reverse order, one block at a time."""
        for stop in range(self._length, 0, -self._block_rows):
            rows = self.read(max(stop - self._block_rows, 0), stop)
            yield rows.take(np.arange(len(rows))[::-1], axis=0)


class SpillingQueue:
    """A priority queue of integer rows, keyed on the first column with FIFO tie-breaking.

    Rows are stored unsorted in buckets. Bucket n holds the keys in ``[bounds[n], bounds[n + 1])``.
    A multi-key bucket is sorted in full when popped, so it must fit in memory. A single-key bucket
    may be any size. Rows must not be pushed into a bucket that the queue has already moved past.
    """

    def __init__(self, spill: SpillContext, bounds: np.ndarray):
        self._spill, self._bounds = spill, bounds
        self._in_memory = [deque() for _ in bounds[1:]]
        self._on_tape = [deque() for _ in bounds[1:]]
        self._held_bytes = 0
        self._current = 0

    @property
    def current_keys(self) -> range:
        """The key range of the bucket that was last popped from."""
        return range(self._bounds[self._current], self._bounds[self._current + 1])

    @property
    def current_is_empty(self) -> bool:
        """Whether the current bucket has no rows left."""
        return not (self._on_tape[self._current] or self._in_memory[self._current])

    def push(self, rows: np.ndarray) -> None:
        """Add rows, which must already be sorted by key."""
        offsets = np.searchsorted(rows[:, 0], self._bounds.astype(rows.dtype))
        for bucket in np.flatnonzero(np.diff(offsets)).tolist():
            self._in_memory[bucket].append(
                rows[offsets[bucket] : offsets[bucket + 1]].copy()
            )
        self._held_bytes += rows.nbytes
        if self._held_bytes > self._spill.memory_bytes:
            self._write_out()

    def pop(self) -> np.ndarray | None:
        """Remove and return the next block of rows in key order, or None if the queue is empty."""
        while self.current_is_empty:
            if self._current + 1 == len(self._in_memory):
                return None
            self._current += 1
        spilled = self._on_tape[self._current]
        in_memory = self._in_memory[self._current]
        is_multi_key = len(self.current_keys) > 1
        chunks = []
        n_rows = 0
        while (spilled or in_memory) and (
            is_multi_key or n_rows < self._spill.block_rows
        ):
            if spilled:
                buffer, start, stop = spilled.popleft()
                chunks.append(buffer.read(start, stop))
            else:
                chunks.append(in_memory.popleft())
                self._held_bytes -= chunks[-1].nbytes
            n_rows += len(chunks[-1])
        rows = np.concatenate(chunks)
        return rows.take(stable_argsort(rows[:, 0]), axis=0) if is_multi_key else rows

    def _write_out(self) -> None:
        buffer = SpillableBuffer(
            self._spill, itertools.chain.from_iterable(self._in_memory)
        )
        start, step = 0, self._spill.block_rows
        for in_memory, spilled in zip(self._in_memory, self._on_tape, strict=True):
            stop = start + sum(map(len, in_memory))
            spilled.extend(
                (buffer, i, min(i + step, stop)) for i in range(start, stop, step)
            )
            in_memory.clear()
            start = stop
        self._held_bytes = 0


def external_sort(
    blocks: Iterable[np.ndarray], key_limit: int, spill: SpillContext
) -> Iterator[np.ndarray]:
    """Sort rows by the first column, whose values must be below ``key_limit`` and mostly unique."""
    queue = SpillingQueue(
        spill, np.arange(0, key_limit + spill.block_rows + 1, spill.block_rows)
    )
    for rows in blocks:
        queue.push(rows.take(stable_argsort(rows[:, 0]), axis=0))
    while (rows := queue.pop()) is not None:
        yield rows


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` of integer keys, several times faster than NumPy's."""
    index_bits = len(keys).bit_length()
    return np.sort(keys.astype(np.int64) << index_bits | np.arange(len(keys))) & (
        (1 << index_bits) - 1
    )
