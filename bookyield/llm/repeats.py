"""Exact substring deduplication: remove every passage that occurs more than once in a corpus, using suffix sorting.

A byte window is duplicated if and only if its suffix shares a window-length prefix with an adjacent suffix in sorted
order. Suffixes are sorted by the column-wise construction in `collection_bwt`, which needs many short strings and one
task per collection. Three steps turn a corpus into such collections without missing any duplicates:

1. Texts are split into `segments`, so identical windows fall in segments with the same anchor. Segments with a
   unique anchor are skipped. Only the rest are fetched, and they are partitioned by anchor.
2. Segments are deduplicated and counted before any text is shuffled, since two copies are enough to detect a repeat.
3. Each task splits its segments again around a long anchor, which is dictionary-encoded as a short id. This leaves
   strings of a few dozen bytes, so sorting takes only a few dozen iterations.

A skewed anchor shared by too many distinct segments, such as a licence line, is split by recursively segmenting them
with a longer anchor. The recursion ends at the latest when the anchor covers the whole window.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    least,
    lit,
    md5,
    struct,
    unhex,
    xxhash64,
)

from bookyield.llm import files, segments
from bookyield.llm.arrays import (
    to_list_array,
    to_string_array,
    flatten_strings,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)
from bookyield.llm.collection_bwt import build_index
from bookyield.llm.frames import (
    checkpoint_and_cleanup,
    text_or_empty,
    unique_column_name,
)
from bookyield.llm.workers import (
    Columns,
    annotate,
    map_batches,
    map_blocks,
    split_batches,
)
from bookyield.operators.keys import skew_safe_join
from bookyield.session import new_scratch_path

# Number of window bytes outside the encoded anchor. Sorting cost is quadratic in this value.
_FLANK_BYTES = 16
# An anchor id is a marker byte that never occurs in UTF-8, plus a three-byte index that is unique per collection.
_ANCHOR_ID_MARKER = 0xFE
_ANCHOR_ID_BYTES = 4

_LOCATION_FIELDS = {"key": pa.binary(), "start": pa.int32(), "end": pa.int32()}
_SEGMENT_KEY_FIELDS = {"anchor": pa.int64(), "digest": pa.binary()}
_SEGMENT_SCHEMA = pa.schema(
    _SEGMENT_KEY_FIELDS
    | {"copies": pa.int64(), "crowded": pa.bool_(), "content": pa.binary()}
)
_SPAN_TYPE = pa.struct({"start": pa.int32(), "end": pa.int32()})
_RESULT_SCHEMA = pa.schema(
    {"removed_spans": pa.list_(_SPAN_TYPE), "kept_bytes": pa.binary()}
)


def _merge_spans(
    row_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each row and return them sorted by row and start."""
    row_prefix = row_indices.astype(np.int64) << 32
    starts = np.sort(row_prefix + starts)
    ends = np.sort(row_prefix + ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    starts = starts[is_boundary[:-1]]
    ends = ends[is_boundary[1:]]
    return starts >> 32, starts.astype(np.int32), ends.astype(np.int32)


def _encode_anchors(
    data: np.ndarray, text_segments: segments.Segments, anchor_length: int
) -> tuple[pa.Array, np.ndarray]:
    """Replace each segment's anchor with a collision-free id, returning the encoded segments and their anchor ids."""
    count = len(text_segments.anchors)
    anchor_ends = text_segments.anchors + anchor_length
    anchor_bytes = sliding_window_view(data, anchor_length)[
        text_segments.anchors
    ].ravel()
    anchor_ids = (
        to_string_array(anchor_bytes, np.arange(count + 1) * anchor_length)
        .dictionary_encode()
        .indices.to_numpy()
    )
    id_bytes = np.full((count, _ANCHOR_ID_BYTES), _ANCHOR_ID_MARKER, np.uint8)
    id_bytes[:, 1:] = (
        anchor_ids[:, None]
        // _ANCHOR_ID_MARKER ** np.arange(_ANCHOR_ID_BYTES - 1)
        % _ANCHOR_ID_MARKER
    )

    starts = np.column_stack(
        [
            text_segments.starts,
            len(data) + np.arange(count) * _ANCHOR_ID_BYTES,
            anchor_ends,
        ]
    )
    sizes = np.column_stack(
        [
            text_segments.anchors - text_segments.starts,
            np.full(count, _ANCHOR_ID_BYTES),
            text_segments.ends - anchor_ends,
        ]
    )
    encoded = np.append(data, id_bytes)[concat_ranges(starts.ravel(), sizes.ravel())]
    return (
        to_string_array(encoded, lengths_to_offsets(sizes.sum(axis=1))).cast(
            pa.large_binary()
        ),
        anchor_ids,
    )


def _find_repeated_windows(
    contents: pa.Array, copy_counts: np.ndarray, length: int, workspace: fs.FileSystem
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and start offset of every duplicate window, given each text's count in `copy_counts`."""
    (data, text_offsets), anchor_length = flatten_strings(contents), max(
        length - _FLANK_BYTES, 1
    )
    text_segments = segments.cut(data, text_offsets, length, anchor_length)
    row_indices = text_segments.owners
    starts = text_segments.starts - text_offsets[text_segments.owners]
    if not len(row_indices):
        return row_indices, starts
    encoded, anchor_ids = _encode_anchors(data, text_segments, anchor_length)

    # Index each string once per occurrence, capped at two, and skip strings whose anchor occurs only once.
    distinct = encoded.dictionary_encode()
    string_ids = distinct.indices.to_numpy()
    weights = copy_counts[row_indices] * (
        np.bincount(anchor_ids, copy_counts[row_indices])[anchor_ids] > 1
    )
    indexed_ids = lengths_to_parent_indices(
        np.minimum(np.bincount(string_ids, weights), 2).astype(np.int64)
    )
    if not len(indexed_ids):
        return row_indices[:0], starts[:0]
    strings = distinct.dictionary.take(indexed_ids)
    index = build_index(strings.to_pylist(), workspace)
    offsets = flatten_strings(strings)[1]

    matches_previous = index.shared >= length - anchor_length + _ANCHOR_ID_BYTES
    match_positions = np.sort(
        index.positions[matches_previous | np.append(matches_previous[1:], False)]
    )
    first_copy = np.searchsorted(indexed_ids, string_ids[weights > 0])
    low, high = np.searchsorted(match_positions, offsets[[first_copy, first_copy + 1]])
    shifts = starts[weights > 0] - offsets[first_copy]
    return row_indices[weights > 0].repeat(high - low), match_positions[
        concat_ranges(low, high - low)
    ] + shifts.repeat(high - low)


def _fetch_segments(block: pa.RecordBatch) -> Columns:
    """Explode each text's `wanted` list into one row per segment, including the segment's bytes."""
    contents = block["content"].to_pylist()
    requests = pa.RecordBatch.from_struct_array(block["wanted"].flatten())
    row_indices = lengths_to_parent_indices(
        block["wanted"].value_lengths().to_numpy()
    ).tolist()
    locations = zip(
        row_indices, requests["start"].to_pylist(), requests["end"].to_pylist()
    )
    return {name: requests[name] for name in requests.schema.names} | {
        "content": [contents[i][start:end] for i, start, end in locations]
    }


@dataclass(frozen=True)
class _RepeatSearch:
    """One recursion level of the search over (key, content) rows. Rows with the same key are duplicates."""

    length: int
    anchor_length: int
    crowd: int
    work_folder: str

    def _describe(self, block: pa.RecordBatch) -> Columns:
        data, offsets = flatten_strings(block["content"])
        row_indices, starts, ends, anchors = segments.cut(
            data, offsets, self.length, self.anchor_length
        )
        data = data.tobytes()
        anchor_hashes = [
            xxhash.xxh3_64_intdigest(data[offset : offset + self.anchor_length])
            for offset in anchors.tolist()
        ]
        return {
            "key": block["key"].take(row_indices),
            "start": starts - offsets[row_indices],
            "end": ends - offsets[row_indices],
            "anchor": np.array(anchor_hashes, np.uint64).view(np.int64),
            "digest": [
                hashlib.sha256(data[start:end]).digest()[:16]
                for start, end in zip(starts.tolist(), ends.tolist())
            ],
        }

    def _shared_places(self, texts_df: DataFrame) -> DataFrame:
        """Return the location, anchor hash and digest of every segment whose anchor occurs more than once."""
        locations_df = checkpoint_and_cleanup(
            map_blocks(
                texts_df,
                "content",
                self._describe,
                pa.schema(_LOCATION_FIELDS | _SEGMENT_KEY_FIELDS),
            )
        )
        shared_anchors_df = (
            locations_df.groupBy("anchor").count().filter(col("count") > 1)
        )
        return checkpoint_and_cleanup(
            skew_safe_join(locations_df, shared_anchors_df, ["anchor"], "left_semi")
        )

    def _distinct_segments(
        self, texts_df: DataFrame, locations_df: DataFrame
    ) -> DataFrame:
        """Return distinct segments with their bytes, occurrence count (`copies`) and anchor skew flag (`crowded`)."""
        distinct_df = locations_df.groupBy(*_SEGMENT_KEY_FIELDS).agg(
            F.count("*").alias("copies"), F.min(struct(*_LOCATION_FIELDS)).alias("at")
        )
        anchor_counts_df = (
            locations_df.select(*_SEGMENT_KEY_FIELDS)
            .distinct()
            .groupBy("anchor")
            .count()
        )
        flagged_df = skew_safe_join(
            distinct_df,
            anchor_counts_df.filter(col("count") > self.crowd),
            ["anchor"],
            "left",
        )
        is_skewed = col("count").isNotNull() & lit(self.anchor_length < self.length)
        request = struct(
            *_SEGMENT_KEY_FIELDS,
            "copies",
            is_skewed.alias("crowded"),
            "at.start",
            "at.end",
        )
        requests_df = flagged_df.groupBy("at.key").agg(
            collect_list(request).alias("wanted")
        )
        # Deduplicate by key, or duplicate rows would emit the same segments again.
        source_texts_df = texts_df.join(requests_df, "key").dropDuplicates(["key"])
        return checkpoint_and_cleanup(
            map_blocks(source_texts_df, "content", _fetch_segments, _SEGMENT_SCHEMA)
        )

    def _sort_suffixes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Yield the duplicate spans in segments sorted by anchor. An anchor is never split across collections."""
        with files.workspace(self.work_folder) as workspace:
            for block in _rebatch_by_anchor(split_batches(batches, "content")):
                row_indices, starts = _find_repeated_windows(
                    block["content"], block["copies"].to_numpy(), self.length, workspace
                )
                row_indices, starts, ends = _merge_spans(
                    row_indices, starts, starts + self.length
                )
                yield {
                    "key": block["digest"].take(row_indices),
                    "start": starts,
                    "end": ends,
                }

    def spans(self, texts_df: DataFrame) -> DataFrame:
        """Return (key, start, end) rows that together cover exactly the duplicate windows."""
        locations_df = self._shared_places(texts_df)
        distinct_df = self._distinct_segments(texts_df, locations_df)
        partitioned_df = (
            distinct_df.filter(~col("crowded"))
            .repartition("anchor")
            .sortWithinPartitions("anchor")
        )
        matches_df = map_batches(
            partitioned_df, self._sort_suffixes, pa.schema(_LOCATION_FIELDS)
        )

        skewed_df = distinct_df.filter("crowded")
        if not skewed_df.isEmpty():
            replicated_key = explode(
                array_repeat("digest", least("copies", lit(2)).cast("int"))
            )
            next_level = replace(
                self,
                anchor_length=self.length - (self.length - self.anchor_length) // 20,
            )
            matches_df = matches_df.union(
                next_level.spans(
                    skewed_df.select(replicated_key.alias("key"), "content")
                )
            )

        relative_spans_df = matches_df.toDF("digest", "inner_start", "inner_end")
        start, end = (col("start") + col(name) for name in ("inner_start", "inner_end"))
        return locations_df.join(relative_spans_df, "digest").select(
            "key", start.alias("start"), end.alias("end")
        )


def _rebatch_by_anchor(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by anchor so that all rows with the same anchor are in one batch."""
    pending = None
    for block in blocks:
        if pending is not None:
            anchors = pending["anchor"].to_numpy()
            split_index = np.searchsorted(anchors, anchors[-1])
            yield pending[:split_index]
            block = pa.concat_batches([pending[split_index:], block])
        pending = block
    if pending is not None:
        yield pending


def _remove_spans(contents: pa.Array, spans: pa.Array, text_as: str | None) -> Columns:
    flat_spans = spans.flatten()
    row_indices = lengths_to_parent_indices(
        spans.value_lengths().fill_null(0).to_numpy()
    )
    row_indices, starts, ends = _merge_spans(
        row_indices,
        flat_spans.field("start").to_numpy(),
        flat_spans.field("end").to_numpy(),
    )
    span_offsets = np.searchsorted(row_indices, np.arange(len(contents) + 1))
    kept_chunks = [[content] for content in contents.to_pylist()]
    for row in np.unique(row_indices):
        row_slice = slice(span_offsets[row], span_offsets[row + 1])
        kept_chunks[row] = [
            kept_chunks[row][0][start:end]
            for start, end in zip([0, *ends[row_slice]], [*starts[row_slice], None])
        ]
    removed_spans = pa.StructArray.from_arrays([starts, ends], type=_SPAN_TYPE)
    columns = {
        "removed_spans": to_list_array(removed_spans, span_offsets),
        "kept_bytes": list(map(b"".join, kept_chunks)),
    }
    if text_as:
        # Decode chunks separately, or the bytes of two truncated characters could combine into a different character.
        columns[text_as] = [
            "".join(chunk.decode(errors="ignore") for chunk in chunks)
            for chunks in kept_chunks
        ]
    return columns


def remove_repeats(
    docs: DataFrame,
    length: int = 400,
    crowd: int = 512,
    work_folder: str | None = None,
    text_as: str | None = None,
) -> DataFrame:
    """Remove every `length`-byte window of `text` that also occurs elsewhere, in the same document or another.

    Adds `removed_spans`, the merged removed ranges as UTF-8 byte offsets, and `kept_bytes`, the remaining bytes, which
    may include partial characters. If `text_as` is set, that column (which may be `text`) gets the remaining complete
    characters. All occurrences are removed, including the first, and matches never cross document boundaries.
    `crowd` is the skew threshold: the maximum distinct segments per anchor in a task. It does not affect the result.
    Temporary files are written under `work_folder`, which defaults to a path in the shared scratch directory.

    Null text is treated as empty, texts shorter than `length` are kept, and duplicate rows count as repeats.
    `doc_id` may be null or non-unique. Existing columns with the same names as the outputs are overwritten.
    """
    if length < 1:
        raise ValueError("The length of a repeat must be positive.")
    spark = docs.sparkSession
    work_folder = files.qualify_path(
        spark, work_folder or new_scratch_path(spark, "suffixes")
    )
    join_key = unhex(md5(concat_ws(":", "doc_id", xxhash64("text"))))
    content = text_or_empty().cast("binary")
    search = _RepeatSearch(length, max(length // 4, 1), crowd, work_folder)
    spans_df = search.spans(
        docs.select(join_key.alias("key"), content.alias("content"))
    )

    temp_column = unique_column_name(docs, text_as or "")
    doc_spans_df = checkpoint_and_cleanup(
        spans_df.groupBy("key").agg(collect_set(struct("start", "end")).alias("spans"))
    )
    joined_df = docs.join(
        doc_spans_df.select(struct("key", "spans").alias(temp_column)),
        join_key == col(temp_column)["key"],
        "left",
    )
    schema = (
        _RESULT_SCHEMA.append(pa.field(text_as, pa.string()))
        if text_as
        else _RESULT_SCHEMA
    )
    return annotate(
        joined_df,
        [content, col(temp_column)["spans"]],
        partial(_remove_spans, text_as=text_as),
        schema,
    ).drop(temp_column)
