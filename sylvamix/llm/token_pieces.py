"""Tokenize documents and split them into pieces that each fit in a training sequence."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    posexplode,
    sequence,
    substring,
    transform,
)

from sylvamix.llm.frames import text_or_empty
from sylvamix.llm.text_arrays import chunks
from sylvamix.llm.token_ids import BYTES_PER_BATCH, ID_TYPE, broadcast_encoder

ID_BYTES = ID_TYPE.itemsize


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, max_tokens: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split the ids into pieces of up to `max_tokens`.

    Returns one row per piece: `doc_id`, the zero-based `piece` index, its `start` and `length`
    within the document, and its `ids` as little-endian 32-bit integers. An empty text yields one
    piece containing only `end_id`, and input rows are not deduplicated. `tokenizer_path` must be a
    local file in the `tokenizers` library's format.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    @arrow_udf("binary")
    def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in chunks(texts, BYTES_PER_BATCH, len(texts)):
                yield get_encoder().encode(texts[chunk], end_id)

    ids, n_bytes = col("ids"), octet_length("ids")
    offsets = sequence(lit(1), n_bytes, lit(max_tokens * ID_BYTES))
    pieces = transform(
        offsets, lambda offset: substring(ids, offset, max_tokens * ID_BYTES)
    )
    return (
        docs.select("doc_id", tokenize(make_valid_utf8(text_or_empty())).alias("ids"))
        .select("doc_id", posexplode(pieces).alias("piece", "ids"))
        .select(
            "doc_id",
            "piece",
            (col("piece").cast("bigint") * max_tokens).alias("start"),
            (n_bytes / ID_BYTES).cast("bigint").alias("length"),
            "ids",
        )
    )
