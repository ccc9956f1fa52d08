"""Write a tokenized corpus in the `sequence_files` format and read it back.

Each file holds one `doc_id` range and is written by a single task under a name unique to that
attempt. Only files listed in the manifest are read, and Spark commits the manifest last. A lost
executor therefore leaves at worst an orphaned file, and readers never see a partial corpus.
"""

import json
import uuid
from collections.abc import Iterator
from itertools import groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lpad, make_valid_utf8, unhex, xxhash64

from sylvamix.llm.frames import text_or_empty
from sylvamix.llm.sequence_files import (
    MANIFEST,
    DocumentBatch,
    SequenceFile,
    write_sequences,
)
from sylvamix.llm.sharding import record_size
from sylvamix.llm.splitters import Ranges, sort_position
from sylvamix.llm.text_arrays import chunks, utf8_bytes
from sylvamix.llm.token_ids import BYTES_PER_BATCH, ID_TYPE, broadcast_encoder
from sylvamix.operators.ranking import with_running_totals
from sylvamix.runtime import (
    DEFAULT_SEED,
    materialize,
    shuffle_partitions,
    input_split_count,
)
from sylvamix.sources.files import FileSystemClient

FILE_SCHEMA = "file_no bigint, name string, n_documents bigint, n_tokens bigint, n_sequences bigint"
DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    sequence_length: int,
    end_id: int,
    n_files: int | None = None,
) -> DataFrame:
    """Write each text's token ids, followed by `end_id`, to a new directory in `doc_id` order.

    Files hold roughly equal amounts of text, with one file per task by default. Returns the
    manifest: each file's `name`, its counts, and its `first_token` and `first_sequence` offsets.

    A null or empty text is encoded as just `end_id`, and a long text spans as many sequences as
    needed. Null ids sort first; rows with duplicate ids are all kept, ordered by a hash of their
    text. Other columns are ignored, and empty input produces no token files. `docs` is read twice.
    """
    spark = docs.sparkSession
    fs = FileSystemClient(docs.sparkSession)
    output_dir, get_encoder = fs.qualified(output_dir), broadcast_encoder(
        spark, tokenizer_path
    )
    metadata = {
        "tokenizer": Path(tokenizer_path).name,
        "length": sequence_length,
        "end_id": end_id,
    }
    fs.publish_text(f"{output_dir}/format.json", json.dumps(metadata))

    def encode_batch(batch: pa.RecordBatch) -> DocumentBatch:
        id_bytes, offsets = utf8_bytes(get_encoder().encode(batch["text"], end_id))
        starts = offsets[:-1] // ID_TYPE.itemsize
        return DocumentBatch(batch["doc_id"], np.frombuffer(id_bytes, ID_TYPE), starts)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_no, group in groupby(
            _parts(batches), lambda batch: batch["file_no"][0].as_py()
        ):
            name = f"part-{file_no:06}-{uuid.uuid4().hex}.arrow"
            encoded = map(encode_batch, group)
            id_type = (
                np.uint16
                if max(get_encoder().highest_id, end_id) < 2**16
                else np.uint32
            )
            counts = write_sequences(
                f"{output_dir}/{name}", encoded, sequence_length, id_type
            )
            yield pa.RecordBatch.from_pylist(
                [{"file_no": file_no, "name": name, **counts._asdict()}]
            )

    sorted_docs = _partition_into_files(
        docs, n_files or max(shuffle_partitions(docs), input_split_count(docs))
    )
    sizes = {"first_token": col("n_tokens"), "first_sequence": col("n_sequences")}
    totals_df = with_running_totals(
        materialize(sorted_docs.mapInArrow(write_partition, FILE_SCHEMA)),
        ["file_no"],
        sizes,
    )
    manifest = totals_df.withColumns(
        {name: col(name) - size for name, size in sizes.items()}
    )
    manifest.write.parquet(f"{output_dir}/{MANIFEST}")
    return spark.read.parquet(f"{output_dir}/{MANIFEST}")


def read_token_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the tokenized documents in `input_dir`, streaming each file in a single task.

    `start` is the document's token offset in the corpus and `n_tokens` is its length, including the
    end token. `ids` holds the token ids as little-endian 32-bit integers.
    """
    input_dir = FileSystemClient(spark).qualified(input_dir)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            token_offset = entry["first_token"]
            for doc_ids, ids, starts in SequenceFile(
                f"{input_dir}/{entry['name']}"
            ).documents():
                offsets = np.append(starts, len(ids))
                arrays = (offsets * ID_TYPE.itemsize).astype(np.int32), ids.astype(
                    ID_TYPE
                )
                buffers = [None, *map(pa.py_buffer, arrays)]
                id_bytes = pa.Array.from_buffers(pa.binary(), len(starts), buffers)
                columns = [doc_ids, token_offset + starts, np.diff(offsets), id_bytes]
                yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])
                token_offset += len(ids)

    manifest = spark.read.parquet(f"{input_dir}/{MANIFEST}")
    partitioned_df = manifest.repartitionById(
        shuffle_partitions(manifest), col("file_no").cast("int")
    )
    return partitioned_df.mapInArrow(read_partition, DOCUMENT_SCHEMA)


def _partition_into_files(docs: DataFrame, n_files: int) -> DataFrame:
    """Return `file_no`, `doc_id` and `text`, range-partitioned and sorted within each file."""
    df = docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    sort_key = sort_position(_to_sortable_bytes(col("doc_id")), col("text"))
    ranges = Ranges.fit(df, sort_key, record_size(), n_files, DEFAULT_SEED)
    partitioned_df = ranges.deal(df, sort_key, "file_no")
    sorted_df = partitioned_df.sortWithinPartitions("doc_id", xxhash64("text"))
    return sorted_df.withColumn("text", make_valid_utf8("text"))


def _to_sortable_bytes(number: Column) -> Column:
    return unhex(lpad(F.hex(number.bitwiseXOR(-(2**63))), 16, "0"))


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into size-limited slices that each belong to a single file."""
    for batch in batches:
        boundaries = np.flatnonzero(np.diff(batch["file_no"], prepend=-1, append=-1))
        for rows in (batch[start:stop] for start, stop in pairwise(boundaries)):
            yield from (
                rows[chunk]
                for chunk in chunks(rows["text"], BYTES_PER_BATCH, len(rows))
            )
