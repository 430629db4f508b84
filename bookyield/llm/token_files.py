"""Read and write a corpus as packed token ids in document order, for use by a training data loader."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from bookyield.llm import files
from bookyield.llm.arrays import to_list_array, flatten_lists, iter_bounded_slices
from bookyield.llm.frames import checkpoint_and_cleanup, text_or_empty
from bookyield.llm.token_format import TokenReader, TokenWriter
from bookyield.llm.tokenizing import TextEncoder, WordEncoder
from bookyield.llm.workers import Columns, map_batches, split_batches

_MANIFEST = "manifest"
_FILE_SCHEMA = pa.schema(
    {"file": pa.string(), "n_documents": pa.int64(), "n_tokens": pa.int64()}
)
_DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "token_ids": pa.list_(pa.int32()),
        "ids_crc32": pa.int64(),
    }
)

_TEXT_BYTES_PER_WRITE = 4 << 20
_IDS_PER_READ = 1 << 20


def _append_end_token(id_lists: pa.Array, end_id: int) -> pa.Array:
    ids, offsets = flatten_lists(id_lists)
    return to_list_array(
        np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
    )


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    end_id: int,
    by_word: bool = False,
    file_tokens: int = 1 << 27,
) -> None:
    """Tokenize each `text` in full, append `end_id`, and write the ids to a new directory in ascending `doc_id` order.

    Documents are range-partitioned in a single shuffle, and each task streams its partition into Simple-8b files
    of about `file_tokens` tokens. The `manifest` table is written last and records each file's global token offset.
    Set `by_word` to use the faster `WordEncoder`.

    A null or empty text produces only `end_id`. Null document ids sort first and ties are broken by text hash.
    Empty input produces an empty manifest. Other columns are ignored.
    """
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(
        (WordEncoder if by_word else TextEncoder)(tokenizer_path)
    )
    output_dir = files.create_output_dir(docs.sparkSession, output_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        blocks = split_batches(batches, "text", _TEXT_BYTES_PER_WRITE)
        for file_index, first_block in enumerate(blocks):
            file_name = (
                f"part-{TaskContext.get().partitionId():08d}-{file_index:05d}.s8b"
            )
            with files.publishing(f"{output_dir}/{file_name}") as sink:
                writer = TokenWriter(sink)
                for block in chain([first_block], blocks):
                    writer.add(
                        block["doc_id"],
                        _append_end_token(
                            broadcast_encoder.value.encode(block["text"]), end_id
                        ),
                    )
                    if writer.n_tokens >= file_tokens:
                        break
                writer.finish()
            yield {
                "file": [file_name],
                "n_documents": [writer.n_documents],
                "n_tokens": [writer.n_tokens],
            }

    texts = docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    texts = texts.withColumn("tie", xxhash64("text"))
    sorted_texts = texts.repartitionByRange("doc_id", "tie").sortWithinPartitions(
        "doc_id", "tie"
    )
    file_stats = checkpoint_and_cleanup(
        map_batches(sorted_texts, write_partition, _FILE_SCHEMA)
    )
    # The unpartitioned window is safe because there is only one row per file.
    start_offset = F.sum("n_tokens").over(Window.orderBy("file")) - col("n_tokens")
    file_stats.withColumn("start", start_offset).write.parquet(
        f"{output_dir}/{_MANIFEST}"
    )


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read token files into one row per document, with its `doc_id`, `token_ids` and global token offset `start`.

    `ids_crc32` is the checksum of the decoded ids as little-endian uint32 values, for comparison with other copies.
    """
    input_dir = files.qualify_path(spark, input_dir)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with files.open_file(f"{input_dir}/{entry['file']}") as source:
                reader = TokenReader(source)
                for doc_slice in iter_bounded_slices(
                    np.diff(reader.offsets), _IDS_PER_READ
                ):
                    offsets = reader.offsets[doc_slice.start : doc_slice.stop + 1]
                    ids, relative_offsets = (
                        reader.ids(offsets[0], offsets[-1]).astype("<u4"),
                        offsets - offsets[0],
                    )
                    yield {
                        "doc_id": reader.doc_ids[doc_slice],
                        "start": entry["start"] + offsets[:-1],
                        "token_ids": to_list_array(ids, relative_offsets),
                        "ids_crc32": [
                            zlib.crc32(ids[start:end])
                            for start, end in pairwise(relative_offsets)
                        ],
                    }

    manifest = spark.read.parquet(f"{input_dir}/{_MANIFEST}")
    return map_batches(
        manifest.repartition(max(manifest.count(), 1)), read_partition, _DOCUMENT_SCHEMA
    )
