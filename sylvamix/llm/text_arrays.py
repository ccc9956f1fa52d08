"""Flat NumPy representations of texts and words, for vectorized processing within a task."""

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.types import DataType

CHUNK_BYTES = 2**19
CHUNK_ROWS = 1024
VALUES_PER_BATCH = 4096
ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
LOW_BYTE_MASKS = np.array([2 ** (8 * size) - 1 for size in range(9)], np.uint64)
# Scripts written without spaces between words. All their characters take at least 3 UTF-8 bytes.
UNSPACED_SCRIPTS = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)
MIN_THREE_BYTE_LEAD = 0xE0

# A ragged array: flat values and the offsets that delimit each text's values.
Ragged = tuple[np.ndarray, np.ndarray]


def map_texts(
    text: Column, func: Callable[[pa.Array], pa.Array], return_type: str | DataType
) -> Column:
    """Apply `func` to a non-null text column as an Arrow UDF, one chunk at a time."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[chunk]) for chunk in chunks(texts)])

    return arrow_udf(apply, return_type)(make_valid_utf8(text))


def chunks(
    texts: pa.Array, target_bytes: int = CHUNK_BYTES, max_rows: int = CHUNK_ROWS
) -> Iterator[slice]:
    """Yield slices of whole texts, by default small enough for their arrays to fit in CPU cache."""
    bounds = sizes_to_bounds(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        stop = min(
            int(bounds.searchsorted(bounds[start] + target_bytes)), start + max_rows
        )
        yield slice(start, stop)
        start = stop


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert segment `sizes` to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], sizes.cumsum()])


def bounds_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each position."""
    return np.arange(len(bounds) - 1).repeat(np.diff(bounds))


def utf8_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of non-null texts and the offsets that delimit them."""
    _, offsets, data = texts.buffers()
    offset_dtype = (
        np.int64 if texts.type in (pa.large_string(), pa.large_binary()) else np.int32
    )
    bounds = np.frombuffer(offsets, offset_dtype, texts.offset + len(texts) + 1)
    bounds = bounds[texts.offset :].astype(np.int64)
    return bytes(memoryview(data or b"")[bounds[0] : bounds[-1]]), bounds - bounds[0]


def byte_mask(data: bytes, byte_class: bytes) -> np.ndarray:
    """Return a mask of the bytes of `data` that are in `byte_class`."""
    return np.frombuffer(
        data.translate(bytes(code in byte_class for code in range(256))), bool
    )


def slice_texts(data: bytes, bounds: np.ndarray) -> pa.Array:
    """Slice UTF-8 `data` into strings between consecutive `bounds`, without copying it."""
    offsets = pa.py_buffer(bounds.astype(np.int32))
    return pa.StringArray.from_buffers(len(bounds) - 1, offsets, pa.py_buffer(data))


def segment_unspaced_scripts(texts: pa.Array) -> pa.Array:
    """Surround each `UNSPACED_SCRIPTS` character with spaces so it is tokenized as a word."""
    if (
        np.frombuffer(utf8_bytes(texts)[0], np.uint8).max(initial=0)
        < MIN_THREE_BYTE_LEAD
    ):
        return texts
    return pc.replace_substring_regex(texts, UNSPACED_SCRIPTS, r" \0 ")


def join_lines(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Concatenate texts as newline-terminated UTF-8, returning the bytes and text offsets."""
    raw = texts.cast(pa.large_binary())
    return b"\n".join([*raw.to_pylist(), b""]), sizes_to_bounds(
        pc.binary_length(raw).to_numpy() + 1
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixer in which every output bit depends on all input bits."""
    values = (values ^ (values >> 32)) * ODD_MULTIPLIER
    values = (values ^ (values >> 29)) * ODD_MULTIPLIER
    return values ^ (values >> 32)


def salt_by_occurrence(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Salt each hash with its occurrence index within its text, making duplicates distinct."""
    keys = hashes + bounds_to_segment_ids(bounds).astype(np.uint64) * ODD_MULTIPLIER
    order = keys.argsort(kind="stable")
    keys = keys[order]
    positions = np.arange(len(order))
    salts = np.empty(len(order), np.uint64)
    salts[order] = positions - np.maximum.accumulate(
        positions * (keys != np.roll(keys, 1))
    )
    return mix64(hashes + salts)


def count_common(left: Ragged, right: Ragged) -> np.ndarray:
    """Count the distinct values shared by each pair of a `left` text and a `right` text."""
    n_left = len(left[1]) - 1
    n_right = len(right[1]) - 1
    split = len(left[0])
    values, codes = np.unique(np.concatenate([left[0], right[0]]), return_inverse=True)
    is_present = np.zeros((2, len(values)), bool)
    is_present[0, codes[:split]] = is_present[1, codes[split:]] = True
    in_both = is_present.all(0)
    is_shared = in_both[codes]
    text_ids = np.concatenate(
        [bounds_to_segment_ids(left[1]), bounds_to_segment_ids(right[1]) + n_left]
    )[is_shared]
    columns = (in_both.cumsum() - 1)[codes[is_shared]]
    n_columns = int(in_both.sum())

    counts = np.zeros((n_left, n_right), np.int64)
    for start in range(0, n_columns, VALUES_PER_BATCH):
        stop = min(start + VALUES_PER_BATCH, n_columns)
        batch_indices = np.flatnonzero((columns >= start) & (columns < stop))
        incidence = np.zeros((n_left + n_right, stop - start), np.float32)
        incidence[text_ids[batch_indices], columns[batch_indices] - start] = 1
        counts += (incidence[:n_left] @ incidence[n_left:].T).astype(np.int64)
    return counts


@dataclass(frozen=True)
class Words:
    """Tokenized texts: each word's hash and byte span in order, and each text's word offsets."""

    hashes: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    bounds: np.ndarray

    @classmethod
    def between(cls, separators: str, texts: pa.Array) -> "Words":
        """Tokenize texts by splitting on newlines and the given ASCII `separators`."""
        raw, text_bounds = join_lines(texts)
        delimiters = f"{separators}\n".encode()
        data = raw.translate(
            bytes.maketrans(delimiters, bytes(len(delimiters)))
        ) + bytes(8)
        edges = np.flatnonzero(
            np.diff(np.frombuffer(data, np.uint8) != 0, prepend=False)
        )
        starts, stops = edges[::2], edges[1::2]

        # Hash words in 8-byte blocks, using a strided view with a uint64 at every byte offset.
        uint64_view = np.ndarray(len(raw), "<u8", data, strides=1)
        block_bounds = sizes_to_bounds((stops - starts + 7) // 8)
        word_ids = bounds_to_segment_ids(block_bounds)
        block_indices = np.arange(len(word_ids)) - block_bounds[word_ids]
        offsets = starts[word_ids] + 8 * block_indices
        blocks = (
            uint64_view[offsets]
            & LOW_BYTE_MASKS[np.minimum(stops[word_ids] - offsets, 8)]
        )
        blocks = mix64(blocks + block_indices.astype(np.uint64) * ODD_MULTIPLIER)
        hashes = np.add.reduceat(blocks, block_bounds[:-1])
        return cls(hashes, starts, stops, starts.searchsorted(text_bounds))

    @classmethod
    def folded(cls, texts: pa.Array) -> "Words":
        """Lowercase texts and tokenize them on ASCII whitespace and punctuation."""
        return cls.between(string.whitespace + string.punctuation, pc.utf8_lower(texts))

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of every word n-gram and each text's offsets into those hashes.

        A text with fewer than `n` words gives one hash of all its words, or none if it has none.
        """
        counts = np.diff(self.bounds)
        remaining = self.bounds[1:].repeat(counts) - np.arange(len(self.hashes))
        hashes = self.hashes.copy()
        for step in range(1, n):
            hashes *= ODD_MULTIPLIER
            hashes[:-step] += self.hashes[step:] * (remaining[:-step] > step)
        spans = counts.clip(1, n)
        return mix64(hashes[remaining >= spans.repeat(counts)]), sizes_to_bounds(
            counts - spans + 1
        )

    def padded_ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Like `ngrams`, but pad both ends of each text so every word appears in `n` n-grams."""
        counts = np.diff(self.bounds)
        bounds = sizes_to_bounds((counts + n - 1) * (counts > 0))
        padded = np.zeros(bounds[-1], np.uint64)
        shifts = (bounds - self.bounds)[:-1]
        padded[np.arange(len(self.hashes)) + shifts.repeat(counts)] = self.hashes
        hashes = padded.copy()
        for step in range(1, n):
            hashes *= ODD_MULTIPLIER
            hashes[step:] += padded[:-step]
        return mix64(hashes), bounds
