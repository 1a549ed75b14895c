"""The suffix array of one shard with its common prefixes, by induced sorting through queues.

This follows Nong, Zhang and Chan (SA-IS, 2009), and Bingmann, Fischer and Osipov, "Inducing Suffix
and LCP Arrays in External Memory" (2013). A suffix is *small* if it sorts before the next suffix of
the text, else *large*, and a *valley* if it is small and follows a large one. Given the order of
the valleys, one sweep through a priority queue induces that of the large suffixes, and a sweep back
that of the small ones. The valleys are ordered by doing the same to a text of at most half the
length.

The queues carry tuples ``(key, position, common prefix)`` in blocks, and go to disk as needed. Only
each level's text and valley positions are read out of order, from memory-mapped files.
"""

from collections.abc import Iterable, Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from starloom.llm.spilling import (
    SpillContext,
    SpillingQueue,
    SpillableBuffer,
    external_sort,
    stable_argsort,
)

KEY, POSITION, CARRIED = range(3)

_UNKNOWN = -1
_COMPARE_CHUNK_SIZE = 32
_NUM_BINS = 48
_MIN_BIN_ROWS = 8192


def build_suffix_array(
    symbols: SpillableBuffer, max_common: int, spill: SpillContext
) -> Iterator[np.ndarray]:
    """Blocks of tuples for all suffixes of positive ``symbols``, from the highest to the lowest.

    ``CARRIED`` is how many symbols, up to ``max_common``, a suffix shares with the one before it.
    """
    if len(symbols):
        level = _RecursionLevel(symbols, spill)
        del symbols
        yield from level.induce(level.sorted_valleys(max_common), max_common)


class _RecursionLevel:
    """One text of the recursion. Each symbol is doubled, plus one if its suffix is small."""

    def __init__(self, symbols: SpillableBuffer, spill: SpillContext):
        self._spill, self._length = spill, len(symbols)
        self._number = np.int32 if self._length < 2**29 else np.int64
        self._text = SpillableBuffer(
            spill,
            SpillableBuffer(spill, _classify_suffixes_reversed(symbols)).backwards(),
        ).read()
        self._valleys = SpillableBuffer(spill, self._find_valleys()).read()
        self._bounds = self._bin_bounds()

    def sorted_valleys(self, max_common: int) -> Iterator[np.ndarray]:
        """Tuples for the valleys in ascending order, from the suffix array of their names."""
        reduced = build_suffix_array(self._names(), (max_common + 1) // 2, self._spill)
        for rows in self._turned(reduced, with_prefixes=True):
            numbers = rows[:, POSITION]
            names_shared = rows[:, CARRIED]
            starts = self._valleys[numbers]
            # Equal names stand for equal symbols, so only what follows them is compared.
            known = (self._valleys[numbers + names_shared] - starts)[1:]
            more = self._common(
                starts[1:] + known, starts[:-1] + known, max_common - known
            )
            common = np.concatenate([[_UNKNOWN], np.minimum(known + more, max_common)])
            yield self._tuples(self._text[starts], starts, common)

    def induce(
        self, valleys: Iterable[np.ndarray], max_common: int | None
    ) -> Iterator[np.ndarray]:
        """Tuples for all suffixes in descending order, from those for the valleys.

        Without ``max_common``, each tuple just passes on what its valley carried.
        """
        upwards = self._sweep(valleys, 0, max_common)
        large = (rows.compress(rows[:, KEY] & 1 == 0, axis=0) for rows in upwards)
        return self._sweep(self._turned(large, max_common is not None), -1, max_common)

    def _names(self) -> SpillableBuffer:
        """For each valley but the last, the rank of the symbols from it through the next valley."""
        count, step, distinct = len(self._valleys) - 1, self._spill.block_rows, 0

        def unsorted() -> Iterator[np.ndarray]:
            for first in range(0, count, step):
                starts = self._valleys[first : min(first + step, count)]
                order = stable_argsort(self._text[starts])
                yield self._tuples(
                    self._text[starts[order]], starts[order], first + order
                )

        def ranked() -> Iterator[np.ndarray]:
            nonlocal distinct
            starts = sizes = np.zeros(1, np.int64)
            for rows in self.induce(unsorted(), None):
                is_valley = (rows[:, KEY] | self._text[rows[:, POSITION] - 1]) & 1 == 0
                _, positions, following = rows.compress(
                    is_valley & (rows[:, POSITION] > 0), 0
                ).T
                starts = np.concatenate([starts[-1:], positions])
                sizes = np.concatenate(
                    [sizes[-1:], self._valleys[following] - positions + 1]
                )
                alike = np.where(sizes[1:] == sizes[:-1], sizes[1:], 0)
                differs = self._common(starts[1:], starts[:-1], alike) < sizes[1:]
                ranks = distinct + np.cumsum(differs)
                distinct += int(differs.sum())
                yield np.column_stack([following - 1, ranks]).astype(self._number)

        in_text_order = external_sort(ranked() if count else [], count, self._spill)
        return SpillableBuffer(
            self._spill, (distinct + 1 - rows[:, 1] for rows in in_text_order)
        )

    def _sweep(
        self, seeds: Iterable[np.ndarray], flip: int, max_common: int | None
    ) -> Iterator[np.ndarray]:
        """Take suffixes from the queue in order, and for each add the one that starts before it.

        Keys are symbols XOR ``flip``, so the sweep back is the same as the sweep up: keys ascend,
        and the suffixes to induce are those with an even key.
        """
        queue = SpillingQueue(
            self._spill, -self._bounds[::-1] if flip else self._bounds
        )
        for rows in seeds:
            rows[:, KEY] ^= flip
            queue.push(rows)
        previous = self._tuples([1], self._length, len(self._valleys) - 1)
        if not flip:
            queue.push(previous)

        while (rows := queue.pop()) is not None:
            rows, unfinished = self._with_own_bin(rows, queue, flip, max_common is None)
            if max_common is not None:
                self._complete_prefixes(rows, previous, max_common)
            keys = self._text[rows[:, POSITION] - 1] ^ flip
            due = keys >= queue.current_keys.stop
            due[unfinished] = keys[unfinished] >= rows[unfinished, KEY]
            sources = np.flatnonzero(due & (keys & 1 == 0))
            sources = sources[stable_argsort(keys[sources])]
            induced = rows.take(sources, axis=0)
            induced[:, KEY] = keys[sources]
            induced[:, POSITION] -= 1
            if max_common is not None:
                induced[:, CARRIED] = _induce_lcp(
                    rows, sources, induced[:, KEY], max_common
                )
            queue.push(induced)
            previous = rows[-1:].copy()
            yield rows

    def _with_own_bin(
        self, rows: np.ndarray, queue: SpillingQueue, flip: int, inherit: bool
    ) -> tuple[np.ndarray, slice]:
        """Add, without queueing them, the chains of suffixes induced into the rows' own bin.

        The chains of a single key may be cut short. Their ends are the slice of rows returned.
        """
        if len(queue.current_keys) > 1:
            steps = self._length
        elif not queue.current_is_empty or not (
            steps := self._spill.block_rows // len(rows)
        ):
            return rows, slice(None)

        def goes_on(keys: np.ndarray, before: np.ndarray) -> np.ndarray:
            return (
                (before & 1 == 0)
                & (before >= keys)
                & (before < queue.current_keys.stop)
            )

        roots = np.flatnonzero(
            goes_on(rows[:, KEY], self._text[rows[:, POSITION] - 1] ^ flip)
        )
        if not len(roots):
            return rows, slice(0)
        lengths = np.ones(len(roots), np.int64)
        growing = np.arange(len(roots))
        done = 1
        while len(growing) and done < steps:
            width = min(done + 1, steps - done)
            places = rows[roots[growing], POSITION, None] - done - np.arange(width + 1)
            keys = self._text[np.maximum(places, -1)] ^ flip
            gained = np.logical_and.accumulate(
                goes_on(keys[:, :-1], keys[:, 1:]), 1
            ).sum(1)
            lengths[growing] += gained
            growing = growing[gained == width]
            done = done + width

        root = np.repeat(roots, lengths)
        depth = np.arange(1, len(root) + 1) - np.repeat(
            np.cumsum(lengths) - lengths, lengths
        )
        starts = rows[root, POSITION] - depth
        keys = self._text[starts] ^ flip
        # A row from the queue sorts before any row of a chain with the same key.
        successor = _dense_ranks(
            self._text[starts + 1] ^ flip, np.where(depth == 1, root, len(rows))
        )
        ranks, reach = _dense_ranks(keys, successor), 1
        while ranks.max() + 1 < len(ranks):
            ranks = _dense_ranks(
                ranks, np.where(depth > reach, np.roll(ranks, reach), 0)
            )
            reach *= 2
        chains = self._tuples(
            keys, starts, rows[root, CARRIED] if inherit else _UNKNOWN
        )
        rows = np.concatenate([rows, chains.take(np.argsort(ranks), axis=0)])
        return rows.take(stable_argsort(rows[:, KEY]), axis=0), slice(
            len(rows) - len(growing), None
        )

    def _complete_prefixes(
        self, rows: np.ndarray, previous: np.ndarray, max_common: int
    ) -> None:
        """Compare directly where a tuple's neighbour was not known when it was queued."""
        new_key = np.diff(rows[:, KEY], prepend=previous[:, KEY]) != 0
        unknown = np.flatnonzero(new_key | (rows[:, CARRIED] == _UNKNOWN))
        neighbours = np.where(
            unknown > 0, rows[unknown - 1, POSITION], previous[:, POSITION]
        )
        rows[unknown, CARRIED] = self._common(
            rows[unknown, POSITION], neighbours, max_common
        )

    def _common(
        self, a: np.ndarray, b: np.ndarray, limit: np.ndarray | int
    ) -> np.ndarray:
        """How many symbols, up to ``limit``, the suffixes at two different places share."""
        limit = np.broadcast_to(np.maximum(limit, 0), a.shape)
        common = (self._text[a] ^ self._text[b] <= 1).astype(np.int64)
        equal = np.flatnonzero((common > 0) & (limit > 1) & (a != b))
        windows = sliding_window_view(self._text, _COMPARE_CHUNK_SIZE)
        width = 4
        while len(equal):
            so_far, part = common[equal], windows[:, :width]
            differs = part[a[equal] + so_far] ^ part[b[equal] + so_far] > 1
            gained = differs.argmax(1)
            gained[(gained == 0) & ~differs[:, 0]] = width
            common[equal] = so_far + gained
            equal = equal[(gained == width) & (so_far + width < limit[equal])]
            width = _COMPARE_CHUNK_SIZE
        return np.minimum(common, limit)

    def _turned(
        self, blocks: Iterable[np.ndarray], with_prefixes: bool
    ) -> Iterator[np.ndarray]:
        """The tuples in reverse order, in which each common prefix belongs to the next tuple."""
        for rows in SpillableBuffer(self._spill, blocks).backwards():
            if with_prefixes:
                rows[:, CARRIED] = np.concatenate([[_UNKNOWN], rows[:-1, CARRIED]])
            yield rows

    def _find_valleys(self) -> Iterator[np.ndarray]:
        for start in range(0, self._length, self._spill.block_rows):
            small = self._text[start : start + self._spill.block_rows + 1] & 1
            yield (np.flatnonzero(small[1:] > small[:-1]) + start + 1).astype(
                self._number
            )

    def _bin_bounds(self) -> np.ndarray:
        """Quantiles of a sample of the keys. A key that spans two of them gets a bin of its own."""
        needed = self._length // self._spill.block_rows
        bins = max(min(self._length // _MIN_BIN_ROWS, _NUM_BINS), needed)
        sample = np.sort(
            self._text[np.random.default_rng(0).integers(0, self._length, 16 * bins)]
        )
        cuts = sample[8::16].astype(np.int64)
        frequent = cuts[1:][cuts[1:] == cuts[:-1]]
        return np.unique(
            np.concatenate([[1, 2], cuts, frequent + 1, [int(self._text.max()) + 1]])
        )

    def _tuples(self, keys, positions, carried) -> np.ndarray:
        rows = np.empty((len(keys), 3), self._number)
        rows[:, KEY], rows[:, POSITION], rows[:, CARRIED] = keys, positions, carried
        return rows


def _classify_suffixes_reversed(symbols: SpillableBuffer) -> Iterator[np.ndarray]:
    """From the end: padding, a small symbol 0 that closes the text, and the doubled symbols."""
    typed = np.array([0] * _COMPARE_CHUNK_SIZE + [1], symbols.read(0, 1).dtype)
    yield typed
    for block in symbols.backwards():
        rises = np.diff(block, prepend=typed[-1] >> 1)
        is_small = np.concatenate([typed[-1:] & 1, rises < 0])
        last_change = np.maximum.accumulate((rises != 0) * np.arange(1, len(block) + 1))
        typed = 2 * block + is_small[last_change]
        yield typed


def _induce_lcp(
    rows: np.ndarray, sources: np.ndarray, keys: np.ndarray, max_common: int
) -> np.ndarray:
    """Neighbours with one key share it, and then the least prefix between their source rows."""
    common = np.full(len(sources), _UNKNOWN)
    paired = np.flatnonzero(keys[1:] == keys[:-1]) + 1
    if len(paired):
        first = sources[paired - 1] + 1
        stop = sources[paired] + 1
        levels = np.frexp(stop - first)[1].astype(np.int64) - 1
        # Row n of this table has the minimum of the 2 ** n values from each place on.
        least = np.empty((levels.max() + 1, len(rows)), np.min_scalar_type(max_common))
        least[0] = np.minimum(rows[:, CARRIED] + 1, max_common)
        for level in range(1, len(least)):
            half = 1 << (level - 1)
            np.minimum(
                least[level - 1, :-half],
                least[level - 1, half:],
                out=least[level, :-half],
            )
        flat, row = least.ravel(), levels * len(rows)
        common[paired] = np.minimum(flat[row + first], flat[row + stop - (1 << levels)])
    return common


def _dense_ranks(major: np.ndarray, minor: np.ndarray) -> np.ndarray:
    """The rank of each pair among the distinct pairs. ``minor`` must not be negative."""
    return np.unique(
        major.astype(np.int64) * (minor.max() + 1) + minor, return_inverse=True
    )[1]
