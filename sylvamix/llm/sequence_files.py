"""Memory-mappable Arrow files of fixed-length token sequences for training.

Files use the Arrow IPC file format: a stream plus a footer that allows random access to batches.
Whole documents are concatenated and packed into rows with these columns:

- `input_ids`: a fixed-size list of 16-bit ids, or 32-bit ids for a larger vocabulary;
- `attention_mask`: a fixed-size list of bits, false only for the padding of a file's last row;
- `start_mask`: a fixed-size list of bits, true where a document begins;
- `doc_ids`: the ids of the documents that begin in the row.

Files are uncompressed, and every batch but the last has `SEQUENCES_PER_BATCH` rows, so any row can
be located from its index and read in place.
"""

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs

from sylvamix.llm.text_arrays import sizes_to_bounds

SEQUENCES_PER_BATCH = 256
MAX_OPEN_FILES = 128
MANIFEST = "manifest"


class DocumentBatch(NamedTuple):
    """A batch of documents: `doc_ids`, concatenated token `ids`, and start offsets (`starts`)."""

    doc_ids: pa.Array
    ids: np.ndarray
    starts: np.ndarray


class FileStats(NamedTuple):
    """Document, token and sequence counts for one file, excluding padding."""

    n_documents: int
    n_tokens: int
    n_sequences: int


def write_sequences(
    path: str, doc_batches: Iterable[DocumentBatch], seq_len: int, id_type: type
) -> FileStats:
    """Write a file of `seq_len`-token sequences, streaming `doc_batches` one at a time."""
    schema = pa.schema(
        {
            "input_ids": pa.list_(pa.from_numpy_dtype(id_type), seq_len),
            "attention_mask": pa.list_(pa.bool_(), seq_len),
            "start_mask": pa.list_(pa.bool_(), seq_len),
            "doc_ids": pa.list_(pa.int64()),
        }
    )
    filesystem, location = _locate(path)
    totals = np.zeros(3, np.int64)
    with filesystem.open_output_stream(location) as sink, pa.ipc.new_file(
        sink, schema
    ) as writer:
        for chunk in _rechunk(doc_batches, seq_len * SEQUENCES_PER_BATCH, id_type):
            batch = _to_record_batch(chunk, seq_len, schema)
            writer.write_batch(batch)
            totals += len(chunk.doc_ids), len(chunk.ids), len(batch)
    return FileStats(*totals.tolist())


class SequenceFile:
    """A reader for one sequence file. Local files are memory-mapped for zero-copy reads."""

    def __init__(self, path: str):
        filesystem, location = _locate(path)
        is_local = isinstance(filesystem, fs.LocalFileSystem)
        source = (
            pa.memory_map(location)
            if is_local
            else filesystem.open_input_file(location)
        )
        self._reader = pa.ipc.open_file(source)

    def __getitem__(self, number: int) -> dict[str, pa.Array]:
        """Return the columns of one sequence. `to_numpy()` on its `input_ids` is zero-copy."""
        batch_index, row_index = divmod(number, SEQUENCES_PER_BATCH)
        batch = self._reader.get_batch(batch_index)
        return {name: batch[name][row_index].values for name in batch.column_names}

    def documents(self) -> Iterator[DocumentBatch]:
        """Yield complete, unpadded documents in order, roughly one record batch at a time."""
        pending_doc_id = pa.array([], pa.int64())
        pending_chunks = []
        for batch in map(
            self._reader.get_batch, range(self._reader.num_record_batches)
        ):
            n_tokens = batch["attention_mask"].flatten().true_count
            ids = batch["input_ids"].flatten().to_numpy()[:n_tokens]
            starts = np.flatnonzero(batch["start_mask"].flatten())
            if len(starts):
                doc_ids = batch["doc_ids"].flatten()
                first = starts[0]
                last = starts[-1]
                if pending_chunks:
                    yield _single_document_batch(
                        pending_doc_id, [*pending_chunks, ids[:first]]
                    )
                yield DocumentBatch(doc_ids[:-1], ids[first:last], starts[:-1] - first)
                pending_doc_id = doc_ids[-1:]
                pending_chunks = []
                ids = ids[last:]
            pending_chunks.append(ids)
        if pending_chunks:
            yield _single_document_batch(pending_doc_id, pending_chunks)


class SequenceDataset:
    """A map-style dataset over the sequences of all files in a directory's manifest.

    It does not require Spark and can be used directly in a training loop.
    """

    def __init__(self, directory: str):
        filesystem, location = _locate(f"{directory}/{MANIFEST}")
        manifest = pq.read_table(location, filesystem=filesystem).sort_by(
            "first_sequence"
        )
        self._paths = [f"{directory}/{name}" for name in manifest["name"].to_pylist()]
        self._bounds = sizes_to_bounds(manifest["n_sequences"].to_numpy())

    def __len__(self) -> int:
        return int(self._bounds[-1])

    def __getitem__(self, number: int) -> dict[str, pa.Array]:
        number = range(len(self))[number]
        file_index = self._bounds.searchsorted(number, "right") - 1
        return _open_cached(self._paths[file_index])[
            number - int(self._bounds[file_index])
        ]


_open_cached = lru_cache(MAX_OPEN_FILES)(SequenceFile)


def _single_document_batch(
    doc_id: pa.Array, token_chunks: list[np.ndarray]
) -> DocumentBatch:
    return DocumentBatch(doc_id, np.concatenate(token_chunks), np.array([0]))


def _rechunk(
    doc_batches: Iterable[DocumentBatch], chunk_size: int, id_type: type
) -> Iterator[DocumentBatch]:
    """Yield chunks of `chunk_size` tokens, each with the documents that start in it.

    The last chunk may be shorter.
    """
    chunk = DocumentBatch(
        pa.array([], pa.int64()), np.empty(0, id_type), np.empty(0, np.int64)
    )
    for batch in doc_batches:
        doc_ids = pa.concat_arrays([chunk.doc_ids, batch.doc_ids])
        starts = np.concatenate([chunk.starts, batch.starts + len(chunk.ids)])
        ids = np.concatenate([chunk.ids, batch.ids.astype(id_type)])
        for start, stop in pairwise([*range(0, len(ids) + 1, chunk_size), len(ids)]):
            doc_slice = slice(*starts.searchsorted([start, stop]))
            chunk = DocumentBatch(
                doc_ids[doc_slice], ids[start:stop], starts[doc_slice] - start
            )
            if len(chunk.ids) == chunk_size:
                yield chunk
    if len(chunk.ids):
        yield chunk


def _to_record_batch(
    chunk: DocumentBatch, seq_len: int, schema: pa.Schema
) -> pa.RecordBatch:
    ids = np.pad(chunk.ids, (0, -len(chunk.ids) % seq_len))
    is_token, is_start = np.zeros((2, len(ids)), bool)
    is_token[: len(chunk.ids)] = is_start[chunk.starts] = True
    flat_arrays = map(pa.array, [ids, is_token, is_start])
    columns = [
        pa.FixedSizeListArray.from_arrays(values, seq_len) for values in flat_arrays
    ]
    bounds = chunk.starts.searchsorted(np.arange(0, len(ids) + 1, seq_len))
    return pa.record_batch(
        [*columns, pa.ListArray.from_arrays(bounds, chunk.doc_ids)], schema
    )


def _locate(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path or URI to a PyArrow filesystem and a path within it."""
    if not re.match(r"(?!file:)\w+://", path):
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", path)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))
