"""Column-wise construction of the Burrows-Wheeler transform (BWT) and LCP array of a string collection.

Implements Bauer, Cox, Rosone and Sciortino, "Lightweight LCP construction for next-generation sequencing
datasets" (WABI 2012). The strings are left-aligned and processed from the last column to the first. Each
iteration inserts one suffix for every string that reaches the column: it streams the previous iteration's file
to a new one, merges in the new rows, and in the same pass computes the insertion position of each string's next
suffix and its longest common prefix (LCP) with both neighbours. Suffixes are never compared directly.

Each row represents a suffix in sorted order. It stores the symbol preceding the suffix (`symbols`) and the LCP
length with the previous row (`shared`). Every string ends in a unique sentinel that sorts before all bytes, so no
common prefix extends past the end of a string.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyarrow import fs

from bookyield.llm.arrays import lengths_to_offsets

# Sentinel preceding a string's first byte. This byte never occurs in UTF-8.
NO_SYMBOL = 0xFF
MAX_STRING_BYTES = np.iinfo(np.uint16).max

PAGE_ROWS = 1 << 17

_Page = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class SuffixIndex:
    """The BWT, LCP array and suffix array, with one row per suffix in sorted order (empty suffixes first)."""

    symbols: np.ndarray
    shared: np.ndarray
    # Start offset of each suffix in the concatenated strings.
    positions: np.ndarray


@dataclass(frozen=True)
class _Insertions:
    """The target row of each string's next suffix, and its LCP with the previous and next rows."""

    rows: np.ndarray
    above: np.ndarray
    below: np.ndarray


def _read_pages(
    work_dir: fs.FileSystem, filename: str, page_rows: int
) -> Iterator[_Page]:
    """Read a file's pages sequentially, splitting any page larger than `page_rows` in half."""
    with work_dir.open_input_stream(filename, compression=None) as source:
        while header := source.read(8):
            n_rows = int.from_bytes(header, "little")
            lcp = np.frombuffer(source.read_buffer(2 * n_rows), np.uint16)
            symbols = np.frombuffer(source.read_buffer(n_rows), np.uint8)
            if n_rows > page_rows:
                yield symbols[: n_rows // 2], lcp[: n_rows // 2]
                symbols, lcp = symbols[n_rows // 2 :], lcp[n_rows // 2 :]
            yield symbols, lcp


def _range_minima(
    values: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the minimum of `values[left + 1 : right + 1]` per range. `values` must end with a padding element."""
    return np.minimum.reduceat(values, np.column_stack([left, right]).ravel() + 1)[::2]


class _InsertionScanner:
    """Computes the next iteration's insertions from the current rows, one page at a time.

    By the LF mapping, if a suffix is preceded by c, the extended suffix has the same rank among suffixes starting
    with c as its row has among rows with symbol c. Its LCP with each neighbour is one plus the minimum LCP between
    its row and the nearest row with the same symbol on that side. Only the last row of each symbol and the LCP
    minima between those rows therefore need to be carried over, and they are prepended to the next page.
    """

    def __init__(self, n_strings: int) -> None:
        self._ranks = np.zeros(n_strings, np.int64)
        self._above, self._below = np.zeros((2, n_strings), np.uint16)
        self._forgotten = np.zeros(256, np.int64)
        self._symbols = np.empty(0, np.uint8)
        self._shared = np.empty(0, np.uint16)
        self._rows = self._strings = np.empty(0, np.int64)

    def feed(
        self,
        symbols: np.ndarray,
        lcp: np.ndarray,
        rows: np.ndarray,
        string_ids: np.ndarray,
    ) -> None:
        """Process the next page. `rows` lists, in ascending order, the suffixes just inserted for `string_ids`."""
        rows = np.append(self._rows, rows + len(self._symbols))
        string_ids = np.append(self._strings, string_ids)
        symbols = np.concatenate([self._symbols, symbols])
        lcp = np.concatenate([self._shared, lcp, lcp[-1:]])
        is_new = np.zeros(len(symbols), bool)
        is_new[rows] = True

        order = np.argsort(symbols, kind="stable")
        ends = np.searchsorted(symbols, np.arange(256, dtype=np.uint8), "right", order)
        starts = np.concatenate([[0], ends[:-1]])
        new_symbols = symbols[rows]
        sorted_pos = np.empty_like(rows)
        sorted_pos[np.argsort(new_symbols, kind="stable")] = np.flatnonzero(
            is_new.take(order, mode="clip")
        )
        self._ranks[string_ids] = (
            self._forgotten[new_symbols] + sorted_pos - starts[new_symbols]
        )
        has_prev = sorted_pos > starts[new_symbols]
        has_next = sorted_pos + 1 < ends[new_symbols]
        self._above[string_ids[has_prev]] = (
            _range_minima(lcp, order[sorted_pos[has_prev] - 1], rows[has_prev]) + 1
        )
        self._below[string_ids[has_next]] = (
            _range_minima(lcp, rows[has_next], order[sorted_pos[has_next] + 1]) + 1
        )

        last_rows = np.sort(order[ends[ends > starts] - 1])
        self._forgotten += np.maximum(ends - starts - 1, 0)
        self._symbols, self._shared = symbols[last_rows], np.minimum.reduceat(
            lcp[:-1], np.append(last_rows[0], last_rows[:-1] + 1)
        )
        self._rows, self._strings = (
            np.flatnonzero(is_new[last_rows]),
            string_ids[~has_next],
        )

    def arrivals(self, symbols: np.ndarray, n_strings: int) -> _Insertions:
        """Return the insertions for the suffixes with `symbols` prepended. Newly active strings add an empty suffix."""
        symbol_counts = self._forgotten + np.bincount(self._symbols, minlength=256)
        rows = n_strings + lengths_to_offsets(symbol_counts)[symbols] + self._ranks
        empty_suffix_rows = np.arange(len(symbols), n_strings)
        zero_lcp = np.zeros(len(empty_suffix_rows), np.uint16)
        return _Insertions(
            np.append(rows, empty_suffix_rows),
            np.append(self._above, zero_lcp),
            np.append(self._below, zero_lcp),
        )


def _merge_insertions(
    pages: Iterator[_Page],
    insertions: _Insertions,
    symbols: np.ndarray,
    scanner: _InsertionScanner,
) -> Iterator[_Page]:
    """Merge `insertions` and their `symbols` into `pages`, feeding each merged page to `scanner` and yielding it."""
    string_ids = np.argsort(insertions.rows)
    rows = insertions.rows[string_ids]
    old_rows_before = rows - np.arange(len(rows))
    n_read = n_inserted = 0
    carry_lcp = None
    for old_symbols, old_lcp in pages:
        stop = np.searchsorted(old_rows_before, n_read + len(old_symbols), "right")
        page_string_ids = string_ids[n_inserted:stop]
        new_rows = rows[n_inserted:stop] - n_read - n_inserted
        n_read = n_read + len(old_symbols)
        n_inserted = stop

        is_old = np.ones(len(old_symbols) + len(new_rows), bool)
        is_old[new_rows] = False
        merged_symbols = np.empty(len(is_old), np.uint8)
        lcp = np.empty(len(is_old) + 1, np.uint16)
        merged_symbols[is_old], merged_symbols[new_rows] = (
            old_symbols,
            symbols[page_string_ids],
        )
        lcp[:-1][is_old] = old_lcp
        # An insertion also updates the LCP of the following row, which may be the first row of the next page.
        if carry_lcp is not None:
            lcp[0] = carry_lcp
        lcp[new_rows + 1] = insertions.below[page_string_ids]
        lcp[new_rows] = insertions.above[page_string_ids]
        carry_lcp = None if is_old[-1] else lcp[-1]

        scanner.feed(merged_symbols, lcp[:-1], new_rows, page_string_ids)
        yield merged_symbols, lcp[:-1]


def _locate_suffixes(symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Recover the suffix array by following the LF mapping backwards from each string's empty suffix."""
    lf_mapping = np.empty(len(symbols), np.int32)
    lf_mapping[np.argsort(symbols, kind="stable")] = np.arange(
        len(ends), len(ends) + len(symbols), dtype=np.int32
    )
    positions = np.empty(len(symbols), np.int32)
    rows = np.arange(len(ends))
    while len(rows):
        positions[rows] = ends
        is_active = symbols[rows] != NO_SYMBOL
        rows = lf_mapping[rows[is_active]]
        ends = ends[is_active] - 1
    return positions


def build_index(
    strings: Sequence[bytes], work_dir: fs.FileSystem, page_rows: int = PAGE_ROWS
) -> SuffixIndex:
    """Build a suffix index over one or more UTF-8 strings of at most `MAX_STRING_BYTES` bytes each.

    Temporary files are written to `work_dir`. There is one iteration per byte of the longest string and each one
    copies all existing rows, so the algorithm is best suited to many short strings.
    """
    data = np.frombuffer(b"".join(strings), np.uint8)
    offsets = lengths_to_offsets([len(string) for string in strings])
    longest_first = np.argsort(-np.diff(offsets), kind="stable")
    starts = offsets[longest_first]
    lengths = np.diff(offsets)[longest_first]

    scanner = _InsertionScanner(0)
    symbols = data[:0]
    prev_filename = None
    for column in range(lengths[0], -1, -1):
        n_active = np.count_nonzero(lengths >= column)
        insertions = scanner.arrivals(symbols, n_active)
        scanner = _InsertionScanner(n_active)
        symbols = (
            data[starts[:n_active] + column - 1]
            if column
            else np.full(n_active, NO_SYMBOL, np.uint8)
        )
        pages = (
            _read_pages(work_dir, prev_filename, page_rows)
            if prev_filename
            else iter([(data[:0], np.empty(0, np.uint16))])
        )
        with work_dir.open_output_stream(
            filename := f"column-{column}", compression=None
        ) as sink:
            for page_symbols, page_lcp in _merge_insertions(
                pages, insertions, symbols, scanner
            ):
                sink.writelines(
                    [len(page_symbols).to_bytes(8, "little"), page_lcp, page_symbols]
                )
        if prev_filename:
            work_dir.delete_file(prev_filename)
        prev_filename = filename

    symbols, lcp = map(
        np.concatenate, zip(*_read_pages(work_dir, prev_filename, page_rows))
    )
    work_dir.delete_file(prev_filename)
    return SuffixIndex(symbols, lcp, _locate_suffixes(symbols, starts + lengths))
