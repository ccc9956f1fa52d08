"""Encode texts as token ids using a tokenizer file from the `tokenizers` library.

The library takes several microseconds per word, and most words repeat. Texts are therefore split at
boundaries no token can cross, and each distinct word is encoded once and cached on the worker
across tasks.
"""

import string
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import AddedToken, Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from sylvamix.llm.text_arrays import byte_mask, chunks, slice_texts, utf8_bytes

ID_TYPE = np.dtype("<u4")
BYTES_PER_BATCH = 4 * 2**20
WORDS_PER_CALL = 256
MAX_REMEMBERED_BYTES = 48 * 2**20

# Delimiter between words that are batched into one tokenizer call.
MARKER = "\x01"
WHITESPACE = b" \t\r\n"
PUNCTUATION = b".,;:!?)"
# UTF-8 leading bytes that can never start a whitespace character.
VISIBLE_BYTES = bytes(set(range(0x21, 0x100)) - {0xC2, 0xE1, 0xE2, 0xE3})
# Synthetic text to detect a tokenizer's sensitivity to whitespace, case or cross-word context.
PROBE_TEXT = (
    "Now it's  a\tTEST,\r\n\nof 12 Wörds. \v\f- (really?!) of the éçß\nEnd \n\n"
)


class FastPath(NamedTuple):
    """Whether to left-trim and lowercase words, and a regex for words that skip preprocessing."""

    folds_case: bool
    plain_word: str


FAST_PATHS = [
    FastPath(True, "^[a-zß-öø-ÿ]+$"),
    FastPath(False, "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"),
    FastPath(False, "^$"),
]


class TextEncoder:
    """Produces the same ids as the library does for whole texts, without adding special tokens.

    Uses the fastest path that encodes a probe text correctly. If splitting into words changes the
    tokenizer's output, it falls back to encoding whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.highest_id = max(tokenizer.get_vocab().values())
        self._full = _build_marker_tokenizer(
            tokenizer, tokenizer.normalizer, tokenizer.pre_tokenizer
        )
        self._bare = _build_marker_tokenizer(
            tokenizer, None, ByteLevel(add_prefix_space=False, use_regex=False)
        )

        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        probe = pa.array(
            [
                PROBE_TEXT,
                *(f"a {token} b{token}. {token.upper()}" for token in added_tokens),
            ]
        )
        for fast_path in (*FAST_PATHS, None):
            self._way = fast_path
            self._known = pa.table({"word": [""], "ids": [b""]})
            if self._encode(probe) == self._whole(probe):
                break

    def encode(self, texts: pa.Array, end_id: int) -> pa.Array:
        """Encode each non-null text as packed `ID_TYPE` token ids, followed by `end_id`."""
        end_bytes = np.array(end_id, ID_TYPE).tobytes()
        encoded = (
            self._encode(texts[chunk])
            for chunk in chunks(texts, BYTES_PER_BATCH, len(texts))
        )
        terminated = [
            pc.binary_join_element_wise(ids, end_bytes, b"") for ids in encoded
        ]
        pa.default_memory_pool().release_unused()
        return pa.chunked_array(terminated, pa.binary()).combine_chunks()

    def _whole(self, texts: pa.Array) -> pa.Array:
        encoded = (
            _encode_text(self._tokenizer, text.as_py()).tobytes() for text in texts
        )
        return pa.array(encoded, pa.binary())

    def _encode(self, texts: pa.Array) -> pa.Array:
        if self._way is None:
            return self._whole(texts)
        words, offsets = _split_words(texts)
        words = words.dictionary_encode()
        if self._way.folds_case:
            normalized = _normalize_words(words.dictionary).dictionary_encode()
            ids = self._look_up(normalized.dictionary).take(normalized.indices)
        else:
            ids = self._look_up(words.dictionary)
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, ids.take(words.indices)), b""
        )

    def _look_up(self, distinct_words: pa.Array) -> pa.Array:
        if self._known.nbytes > MAX_REMEMBERED_BYTES:
            self._known = self._known.schema.empty_table()
        indices = pc.index_in(self._known["word"], distinct_words)
        cached_ids = self._known["ids"].filter(indices.is_valid())
        indices = indices.drop_null()
        misses = np.delete(np.arange(len(distinct_words)), indices.to_numpy())
        is_plain = np.asarray(
            pc.match_substring_regex(distinct_words.take(misses), self._way.plain_word)
        )
        ids, indices = cached_ids.chunks, [indices]
        for word_indices, tokenizer in [
            (misses[is_plain], self._bare),
            (misses[~is_plain], self._full),
        ]:
            if len(words := distinct_words.take(word_indices)):
                batches = (
                    words[start:][:WORDS_PER_CALL]
                    for start in range(0, len(words), WORDS_PER_CALL)
                )
                ids.append(
                    pa.concat_arrays(
                        [self._together(batch, tokenizer) for batch in batches]
                    )
                )
                indices.append(word_indices)
                new_entries = pa.table({"word": words, "ids": ids[-1]})
                self._known = pa.concat_tables([self._known, new_entries])
        return (
            pa.chunked_array(ids, pa.binary())
            .combine_chunks()
            .take(np.hstack(indices).argsort())
        )

    def _together(self, words: pa.Array, tokenizer: Tokenizer) -> pa.Array:
        """Encode `words` in one tokenizer call, or individually if any contains `MARKER`."""
        ids = _encode_text(
            tokenizer, MARKER.join(["", *words.to_numpy(zero_copy_only=False), ""])
        )
        marker_indices = np.flatnonzero(ids == tokenizer.token_to_id(MARKER))
        if len(marker_indices) != len(words) + 1:
            return self._whole(words)
        offsets = (
            ID_TYPE.itemsize * (marker_indices - np.arange(len(marker_indices)))
        ).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.delete(ids, marker_indices)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(words), buffers)


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str
) -> Callable[[], TextEncoder]:
    """Broadcast a local tokenizer file and return a getter for each worker's cached encoder."""
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    # Workers reuse their copy of a broadcast across tasks, so anything stored in it is reused too.
    broadcast = spark.sparkContext.broadcast({"definition": definition})

    def get_encoder() -> TextEncoder:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = TextEncoder(broadcast.value["definition"])
        return broadcast.value["encoder"]

    return get_encoder


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split before the last whitespace preceding a word, and before punctuation after a letter."""
    data, offsets = utf8_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (
        byte_mask(data, WHITESPACE)[:-1] & byte_mask(data, VISIBLE_BYTES)[1:]
    )
    is_boundary[offsets - 1] = False
    is_boundary[1:-1] |= (
        byte_mask(data, string.ascii_letters.encode())[:-1]
        & byte_mask(data, PUNCTUATION)[1:]
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return slice_texts(data, boundaries), boundaries.searchsorted(offsets).astype(
        np.int32
    )


def _normalize_words(words: pa.Array) -> pa.Array:
    trimmed = pc.ascii_ltrim(words, WHITESPACE.decode())
    return pc.if_else(pc.utf8_is_alpha(trimmed), pc.ascii_lower(trimmed), words)


def _build_marker_tokenizer(
    tokenizer: Tokenizer, normalizer: object, pre_tokenizer: object
) -> Tokenizer:
    """Build a tokenizer that shares the model of `tokenizer` and adds `MARKER` as a token."""
    marker_tokenizer = Tokenizer(tokenizer.model)
    added_tokens = tokenizer.get_added_tokens_decoder()
    marker_tokenizer.normalizer, marker_tokenizer.pre_tokenizer = (
        normalizer,
        pre_tokenizer,
    )
    marker_tokenizer.add_tokens(
        [*map(added_tokens.get, sorted(added_tokens)), AddedToken(MARKER, special=True)]
    )
    return marker_tokenizer


def _encode_text(tokenizer: Tokenizer, text: str) -> np.ndarray:
    (encoding,) = tokenizer.encode_batch_fast([text], add_special_tokens=False)
    return np.array(encoding.ids, ID_TYPE)
