"""Binary format for token files. All integers are little-endian.

magic      8 bytes
words      Simple-8b words encoding the concatenated token ids of all documents
escapes    escaped ids, 32 bits each
blocks     word and escape offsets of each block, followed by the end offsets
documents  id, token count and id validity flag of each document
trailer    entry counts of the four sections, followed by the magic bytes
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from bookyield.llm import simple8b
from bookyield.llm.arrays import flatten_lists, lengths_to_offsets
from bookyield.llm.simple8b import BLOCK_IDS

MAGIC = b"TOKS8B01"

_WORD, _ESCAPE = np.dtype("<u8"), np.dtype("<u4")
_BLOCK_DTYPE = np.dtype([("words", "<i8"), ("escapes", "<i8")])
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("n_tokens", "<i8"), ("has_id", "?")])
_SECTION_DTYPES = (_WORD, _ESCAPE, _BLOCK_DTYPE, _DOCUMENT_DTYPE)
_TRAILER_BYTES = 8 * len(_SECTION_DTYPES) + len(MAGIC)


class TokenWriter:
    """Streaming token file writer. Writes blocks as they fill and buffers only the small sections until `finish`."""

    def __init__(self, sink: pa.NativeFile) -> None:
        self._sink = sink
        self._unpacked = np.empty(0, np.uint32)
        self._escapes = []
        self._word_counts = []
        self._escape_counts = []
        self._documents = [np.empty(0, _DOCUMENT_DTYPE)]
        self.n_documents = self.n_tokens = 0
        sink.write(MAGIC)

    def _write(self, ids: np.ndarray) -> None:
        packed = simple8b.pack(ids)
        self._sink.write(packed.words.astype(_WORD).tobytes())
        self._escapes.append(packed.escapes)
        self._word_counts.append(packed.word_counts)
        self._escape_counts.append(packed.escape_counts)

    def add(self, doc_ids: pa.Array, id_lists: pa.Array) -> None:
        """Append documents."""
        ids, offsets = flatten_lists(id_lists)
        fields = (
            doc_ids.fill_null(0).to_numpy(),
            np.diff(offsets),
            np.asarray(doc_ids.is_valid()),
        )
        self._documents.append(np.rec.fromarrays(fields, _DOCUMENT_DTYPE))
        self.n_documents, self.n_tokens = self.n_documents + len(
            doc_ids
        ), self.n_tokens + len(ids)
        ids = np.concatenate([self._unpacked, ids.astype(np.uint32)])
        full_block_ids, self._unpacked = np.split(
            ids, [len(ids) - len(ids) % BLOCK_IDS]
        )
        self._write(full_block_ids)

    def finish(self) -> None:
        self._write(self._unpacked)
        counts = self._word_counts, self._escape_counts
        block_offsets = np.rec.fromarrays(
            [lengths_to_offsets(np.concatenate(chunks)) for chunks in counts],
            _BLOCK_DTYPE,
        )
        sections = (
            np.concatenate(self._escapes).astype(_ESCAPE),
            block_offsets,
            np.concatenate(self._documents),
        )
        entry_counts = np.array(
            [block_offsets["words"][-1], *map(len, sections)], "<i8"
        )
        self._sink.writelines(
            [*(section.tobytes() for section in (*sections, entry_counts)), MAGIC]
        )


class TokenReader:
    """Random-access token file reader. Read document i with `ids(offsets[i], offsets[i + 1])`."""

    def __init__(self, source: pa.NativeFile) -> None:
        self._source = source
        trailer = source.read_at(_TRAILER_BYTES, max(source.size() - _TRAILER_BYTES, 0))
        if len(trailer) < _TRAILER_BYTES or not trailer.endswith(MAGIC):
            raise ValueError("This is not a complete token file.")
        entry_counts = dict(
            zip(_SECTION_DTYPES, np.frombuffer(trailer, "<i8", len(_SECTION_DTYPES)))
        )
        section_offsets = len(MAGIC) + lengths_to_offsets(
            [count * dtype.itemsize for dtype, count in entry_counts.items()]
        )
        if section_offsets[-1] + _TRAILER_BYTES != source.size():
            raise ValueError("The token file's length disagrees with its trailer.")
        self._starts = dict(zip(_SECTION_DTYPES, section_offsets))
        self._blocks = self._read(_BLOCK_DTYPE, 0, entry_counts[_BLOCK_DTYPE])
        documents = self._read(_DOCUMENT_DTYPE, 0, entry_counts[_DOCUMENT_DTYPE])
        self.doc_ids = pa.array(documents["doc_id"].copy(), mask=~documents["has_id"])
        self.offsets = lengths_to_offsets(documents["n_tokens"])

    def _read(self, section: np.dtype, start: int, stop: int) -> np.ndarray:
        item_size = section.itemsize
        return np.frombuffer(
            self._source.read_at(
                (stop - start) * item_size, self._starts[section] + start * item_size
            ),
            section,
        )

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in the range [`start`, `stop`), reading only the blocks that contain them."""
        start_block = self._blocks[start // BLOCK_IDS]
        end_block = self._blocks[-(-stop // BLOCK_IDS)]
        words = self._read(_WORD, start_block["words"], end_block["words"])
        escapes = self._read(_ESCAPE, start_block["escapes"], end_block["escapes"])
        return simple8b.unpack(words, escapes)[start % BLOCK_IDS :][: stop - start]
