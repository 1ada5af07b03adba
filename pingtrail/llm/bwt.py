"""Build the Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array of a string collection.

Uses the column-wise algorithm of Bauer, Cox, Rosone and Sciortino (2012). Each pass extends every string
by one symbol to the left, inserting one suffix per string. The partial BWT and its LCP values are stored
in a file, which each pass reads sequentially while writing the next one. The same scan computes the
insert positions and LCP updates for the next pass.

Strings are aligned at their first byte, so shorter strings become active in later passes and no end
marker needs to be stored before the final pass.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import quote

import numpy as np
from pyarrow import NativeFile, fs

from pingtrail.llm.texts import TextBatch

# Number of records a pass holds in memory at a time.
BLOCK_RECORDS = 1 << 16
# Each record packs a suffix's LCP value into the high bits and its preceding byte into the low bits.
_SYMBOL_BITS = 8
_SYMBOLS = np.arange(1 << _SYMBOL_BITS, dtype=np.uint32)
_POSITION_BITS = 32 - _SYMBOL_BITS
_NO_STRING = -1


@dataclass(frozen=True)
class SuffixIndex:
    """Index of all suffixes of a collection in sorted order, with empty suffixes first.

    ``bwt`` holds the byte preceding each suffix, or -1 for a full string. ``lcp`` holds each suffix's common prefix
    length with the previous suffix, capped at the limit. ``string_ranks`` holds the rank of each full string.
    """

    bwt: np.ndarray
    lcp: np.ndarray
    string_ranks: np.ndarray

    def leading_ranks(self, counts: np.ndarray) -> np.ndarray:
        """Return the concatenated ranks of the ``counts[i]`` longest suffixes of each string ``i``."""
        next_suffix = np.argsort(self.bwt, kind="stable")
        ranks = np.empty(counts.sum(), np.int64)
        ends = np.cumsum(counts)
        offsets = ends - counts
        current = self.string_ranks
        while (active := offsets < ends).any():
            offsets = offsets[active]
            ends = ends[active]
            current = current[active]
            ranks[offsets] = current
            offsets = offsets + 1
            current = next_suffix[current]
        return ranks


@dataclass(frozen=True)
class _Changes:
    """The record inserts and LCP-only updates for one pass, in ascending rank order."""

    ranks: np.ndarray
    lcps: np.ndarray
    strings: np.ndarray


def build_index(
    strings: TextBatch,
    lcp_limit: int,
    folder_uri: str,
    block_records: int = BLOCK_RECORDS,
) -> SuffixIndex:
    """Build the suffix index of a non-empty string collection, writing temporary files under ``folder_uri``."""
    lengths = np.diff(strings.bounds)
    dtype = np.min_scalar_type(((lcp_limit + 1) << _SYMBOL_BITS) - 1)
    preceding_bytes = np.append(np.uint8(0), strings.array)
    changes = _Changes(*np.empty((3, 0), np.int64))
    n_records = n_active = 0
    with _task_temp_dir(folder_uri) as temp_fs:
        temp_fs.open_output_stream(f"column-{lengths.max() + 1}").close()
        for column in range(lengths.max(), -1, -1):
            # Insert the empty suffixes of strings ending at this column after those of already active strings.
            new_strings = np.flatnonzero(lengths == column)
            n_active += len(new_strings)
            applied = _Changes(
                np.concatenate([np.arange(-len(new_strings), 0), changes.ranks])
                + n_active,
                np.concatenate([np.zeros_like(new_strings), changes.lcps]),
                np.concatenate([new_strings, changes.strings]),
            )
            symbols = preceding_bytes[
                strings.bounds[applied.strings[applied.strings != _NO_STRING]] + column
            ]
            n_records += n_active
            scan = _Scan(lcp_limit)
            input_path, output_path = f"column-{column + 1}", f"column-{column}"
            with temp_fs.open_input_stream(
                input_path
            ) as source, temp_fs.open_output_stream(output_path) as target:
                for block, positions, inserted in _merge_changes(
                    source, applied, symbols, n_records, dtype, block_records
                ):
                    target.write(block)
                    scan.take_in(block, positions, inserted)
            temp_fs.delete_file(input_path)
            changes = scan.next_changes()
        with temp_fs.open_input_stream("column-0") as source:
            records = np.frombuffer(source.read(), dtype)
    is_full_string = applied.strings != _NO_STRING
    string_ranks = applied.ranks[is_full_string][
        np.argsort(applied.strings[is_full_string])
    ]
    bwt = records.astype(np.uint8).astype(np.int16)
    bwt[string_ranks] = -1
    return SuffixIndex(bwt, records >> _SYMBOL_BITS, string_ranks)


def _merge_changes(
    source: NativeFile,
    changes: _Changes,
    symbols: np.ndarray,
    n_records: int,
    dtype: np.dtype,
    block_records: int,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Merge changes into the stored records, yielding each block with its inserts' positions and string indices."""
    is_insert = changes.strings != _NO_STRING
    new_ranks = changes.ranks[is_insert]
    new_strings = changes.strings[is_insert]
    for start in range(0, n_records, block_records):
        block = np.empty(min(block_records, n_records - start), dtype)
        insert_slice = slice(*np.searchsorted(new_ranks, [start, start + len(block)]))
        new_positions = new_ranks[insert_slice] - start
        is_existing = np.ones(len(block), np.bool_)
        is_existing[new_positions] = False
        block[is_existing] = np.frombuffer(
            source.read((len(block) - len(new_positions)) * dtype.itemsize), dtype
        )
        block[new_positions] = symbols[insert_slice]
        change_slice = slice(
            *np.searchsorted(changes.ranks, [start, start + len(block)])
        )
        change_positions = changes.ranks[change_slice] - start
        block[change_positions] = (
            block[change_positions].astype(np.uint8)
            | changes.lcps[change_slice] << _SYMBOL_BITS
        )
        yield block, new_positions, new_strings[insert_slice]


class _Scan:
    """Computes the next pass's changes from the current pass's records as they are written.

    The suffix of a record with symbol ``c`` becomes ``c`` + suffix, whose rank among the suffixes that start
    with ``c`` is the number of earlier records with ``c``. Its LCP with its predecessor is one more than the
    minimum LCP since the previous such record. The same applies to the next record with ``c``.
    """

    def __init__(self, lcp_limit: int) -> None:
        self._lcp_limit = lcp_limit
        self._n_seen = np.zeros(len(_SYMBOLS), np.int64)
        self._least_since = np.full(len(_SYMBOLS), -1)
        self._last_was_new = np.zeros(len(_SYMBOLS), np.bool_)
        self._found: list[tuple[np.ndarray, ...]] = []

    def take_in(
        self, block: np.ndarray, new_positions: np.ndarray, new_strings: np.ndarray
    ) -> None:
        # Pack the symbol, position and new-record flag into one key, since sort is much faster than argsort.
        keys = block.astype(np.uint32)
        keys <<= _POSITION_BITS
        keys |= np.arange(0, 2 * len(block), 2, dtype=np.uint32)
        keys[new_positions] |= 1
        new_by_symbol = new_strings[np.argsort(keys[new_positions])]
        keys.sort()
        bucket_bounds = np.append(
            np.searchsorted(keys, _SYMBOLS << _POSITION_BITS), len(block)
        )
        present = np.flatnonzero(np.diff(bucket_bounds))
        heads = bucket_bounds[present]
        tails = bucket_bounds[present + 1] - 1

        is_new = (keys.astype(np.uint8) & 1).view(np.bool_)
        follows_new = np.roll(is_new, 1)
        follows_new[heads] = self._last_was_new[present]
        indices = np.flatnonzero(is_new | follows_new)
        symbols = (keys[indices] >> _POSITION_BITS).astype(np.uint8)
        n_before = indices - bucket_bounds[symbols]
        padded = np.append(block, block.dtype.type(self._lcp_limit << _SYMBOL_BITS))
        min_lcp = _min_lcps(
            padded,
            np.where(n_before > 0, _next_positions(keys[indices - 1]), 0),
            _next_positions(keys[indices]),
        )
        min_lcp = np.where(
            n_before > 0, min_lcp, np.minimum(min_lcp, self._least_since[symbols])
        )
        strings = np.full(len(indices), _NO_STRING)
        strings[is_new[indices]] = new_by_symbol
        self._found.append(
            (
                symbols,
                self._n_seen[symbols] + n_before,
                np.minimum(min_lcp + 1, self._lcp_limit),
                strings,
            )
        )

        self._n_seen += np.diff(bucket_bounds)
        self._least_since = np.minimum(
            self._least_since, int(block.min()) >> _SYMBOL_BITS
        )
        self._least_since[present] = _min_lcps(
            padded, _next_positions(keys[tails]), np.full(len(tails), len(block))
        )
        self._last_was_new[present] = is_new[tails]

    def next_changes(self) -> _Changes:
        """Return the next pass's changes, ranked among the non-empty suffixes."""
        symbols, ranks, lcps, strings = map(np.concatenate, zip(*self._found))
        ranks += (np.cumsum(self._n_seen) - self._n_seen)[symbols]
        sort_order = np.argsort(symbols, kind="stable")
        return _Changes(ranks[sort_order], lcps[sort_order], strings[sort_order])


def _next_positions(keys: np.ndarray) -> np.ndarray:
    """Return the position just after the record encoded in each sort key."""
    return (keys % (1 << _POSITION_BITS) >> 1) + 1


def _min_lcps(records: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    min_records = np.minimum.reduceat(records, np.column_stack([starts, ends]).ravel())[
        ::2
    ]
    return min_records.astype(np.int64) >> _SYMBOL_BITS


@contextmanager
def _task_temp_dir(parent_uri: str) -> Iterator[fs.FileSystem]:
    """Create a temporary directory per task attempt, so a retry never sees files left by a lost executor."""
    filesystem, parent = fs.FileSystem.from_uri(
        quote(parent_uri.replace("s3a://", "s3://"), safe=":/@")
    )
    path = f"{parent}/{uuid.uuid4().hex}"
    filesystem.create_dir(path)
    try:
        yield fs.SubTreeFileSystem(path, filesystem)
    finally:
        filesystem.delete_dir(path)
