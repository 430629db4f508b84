"""Near-duplicate detection: cluster documents transitively by the Hamming distance of their SimHash fingerprints.

Each fingerprint is split into segments and mapped to a grid point whose coordinates are the segments' popcounts.
Flipping a bit moves that point by one step, so the Manhattan distance between two points is a lower bound on the
Hamming distance between their fingerprints. Any two points within a given radius can reach a common grid cell in
half as many steps. An equi-join on the cell therefore yields every close pair as a candidate, and candidates are
then filtered by exact Hamming distance.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    call_function,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from bookyield.llm.arrays import lengths_to_parent_indices
from bookyield.llm.frames import (
    checkpoint_and_cleanup,
    text_or_empty,
    unique_column_name,
)
from bookyield.llm.workers import Columns, annotate
from bookyield.operators.graphs import connected_components
from bookyield.operators.keys import skew_safe_join

_SEED = 42
_BITS = 64
_SIGN_BIT = -(1 << 63)
_BYTE_TO_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    np.float64
)


def _shingle_hashes(text: bytes, shingle_words: int) -> np.ndarray:
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    return np.array(
        [
            xxhash.xxh64_intdigest(shingle, _SEED)
            for shingle in map(b" ".join, shingles)
        ],
        np.uint64,
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> Columns:
    hashes = [
        _shingle_hashes(text, shingle_words)
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    shingle_counts = np.array(list(map(len, hashes)))
    bin_offsets = lengths_to_parent_indices(shingle_counts) * 256
    byte_lanes = np.concatenate(hashes).view(np.uint8).reshape(-1, 8).T
    bit_counts = [
        np.bincount(bin_offsets + lane, minlength=len(texts) * 256).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for lane in byte_lanes
    ]
    return {
        "fingerprint": np.packbits(
            2 * np.hstack(bit_counts) > shingle_counts[:, None]
        ).view(np.int64)
    }


def add_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add a SimHash `fingerprint` column: the bits set in more than half of the word shingles' XXH64 hashes.

    Text is split on ASCII whitespace and only A-Z are lowercased. A text with fewer than `shingle_words` words
    forms a single shingle. Null texts and texts with no words get a fingerprint of zero.
    """
    fingerprint_fn = partial(_compute_fingerprints, shingle_words=shingle_words)
    return annotate(
        docs, [text_or_empty()], fingerprint_fn, pa.schema({"fingerprint": pa.int64()})
    )


def _grid_point(fingerprint: Column, segment_bits: int) -> Column:
    """Return the per-segment popcounts packed into one integer, each at its segment's bit offset."""
    width = 1
    while width < segment_bits:
        lower_mask = sum(
            (1 << width) - 1 << bit_offset for bit_offset in range(0, _BITS, 2 * width)
        )
        lower, upper = (
            shiftrightunsigned(fingerprint, shift).bitwiseAND(lower_mask)
            for shift in (0, width)
        )
        # Emulate unsigned addition: the top count may need the sign bit, which Spark would treat as an overflow.
        fingerprint, width = (lower.bitwiseOR(_SIGN_BIT) + upper).bitwiseXOR(
            _SIGN_BIT
        ), 2 * width
    return fingerprint


def _explode_nearby_cells(
    fingerprints: DataFrame, max_steps: int, segment_bits: int
) -> DataFrame:
    """Explode each fingerprint into one row per distinct `cell` within `max_steps` of its grid point."""
    cell = col("cell")
    move = col("move")
    prev_move = col("earlier")
    point = _grid_point(col("fingerprint"), segment_bits)
    cells = fingerprints.select(
        "fingerprint", point.alias("cell"), lit(-1).alias("earlier")
    )
    # Move 2i decrements coordinate i, 2i + 1 increments it and -1 is a no-op. Moves apply in order, never reversing.
    moves = sequence(lit(-1), lit(2 * _BITS // segment_bits - 1))
    bit_offset = shiftright(move, 1) * segment_bits
    delta = when(move < 0, 0).otherwise(move % 2 * 2 - 1).cast("bigint")
    popcount = call_function("shiftrightunsigned", cell, bit_offset).bitwiseAND(
        2 * segment_bits - 1
    )
    is_in_order = (move == prev_move) | (shiftright(move, 1) > shiftright(prev_move, 1))
    next_cell = cell.bitwiseXOR(
        call_function("shiftleft", popcount.bitwiseXOR(popcount + delta), bit_offset)
    )
    for _ in range(max_steps):
        valid_moves = cells.withColumn("move", explode(moves)).filter(
            is_in_order & (popcount + delta).between(0, segment_bits)
        )
        cells = valid_moves.select(
            "fingerprint", next_cell.alias("cell"), move.alias("earlier")
        )
    return cells.drop("earlier")


def find_similar_pairs(
    fingerprints: DataFrame, max_distance: int = 2, segment_bits: int = 2
) -> DataFrame:
    """Return (node, neighbour) pairs of distinct fingerprints within Hamming distance `max_distance`.

    A pair appears once per shared cell. Narrower segments produce more cells per fingerprint but fewer false
    candidates: with two-bit segments and distance two there are about 49 cells, and two unrelated fingerprints
    collide with probability below 1e-10.
    """
    if segment_bits not in (2, 4, 8, 16, 32):
        raise ValueError("A segment must have 2, 4, 8, 16 or 32 bits.")
    left = _explode_nearby_cells(
        fingerprints, (max_distance + 1) // 2, segment_bits
    ).toDF("node", "cell")
    right = _explode_nearby_cells(fingerprints, max_distance // 2, segment_bits).toDF(
        "neighbour", "cell"
    )
    node = col("node")
    neighbour = col("neighbour")
    # Force a sort-merge join: Spark cannot estimate the fan-out of the explode and might broadcast the cells.
    candidates = left.join(right.hint("merge"), "cell").filter(node < neighbour)
    return candidates.filter(
        bit_count(node.bitwiseXOR(neighbour)) <= max_distance
    ).select("node", "neighbour")


def _with_groups(df: DataFrame, max_distance: int, segment_bits: int) -> DataFrame:
    """Add each `fingerprint`'s connected component as `group`, matching duplicates once. `df` must be materialized."""
    # Fingerprints are small but explode into many cells, so keep the partition count of the source texts.
    distinct_fingerprints = checkpoint_and_cleanup(
        df.select("fingerprint")
        .distinct()
        .repartition(max(df.rdd.getNumPartitions(), 1))
    )
    components = connected_components(
        find_similar_pairs(distinct_fingerprints, max_distance, segment_bits)
    ).toDF("fingerprint", "group")
    clustered = skew_safe_join(df, components, ["fingerprint"], "left")
    return clustered.withColumn("group", coalesce("group", "fingerprint"))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    segment_bits: int = 2,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its connected component.

    Texts with no words all have fingerprint zero and are clustered like any others. Duplicate rows are preserved,
    `component_id` is null only if every id in the component is null, and other columns are ignored.
    """
    fingerprints = checkpoint_and_cleanup(
        add_fingerprints(docs.select("doc_id", "text"), shingle_words).drop("text")
    )
    clustered = _with_groups(fingerprints, max_distance, segment_bits)
    component_ids = clustered.groupBy("group").agg(
        F.min("doc_id").alias("component_id")
    )
    return skew_safe_join(clustered, component_ids, ["group"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    segment_bits: int = 2,
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each `near_duplicate_groups` group, preserving all columns.

    Null ids sort last, ties are broken by text hash, and exact duplicate rows are reduced to one.
    """
    key_name = unique_column_name(docs)
    row_key = struct(
        isnull("doc_id").alias("no_id"), "doc_id", xxhash64("text").alias("hash")
    )
    fingerprints = checkpoint_and_cleanup(
        add_fingerprints(
            docs.select(row_key.alias(key_name), "text"), shingle_words
        ).drop("text")
    )
    canonical_keys = (
        _with_groups(fingerprints, max_distance, segment_bits)
        .groupBy("group")
        .agg(F.min(key_name).alias(key_name))
    )
    return (
        docs.withColumn(key_name, row_key)
        .join(canonical_keys, key_name, "left_semi")
        .dropDuplicates([key_name])
        .drop(key_name)
    )
