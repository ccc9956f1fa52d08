"""Jobs that run each corpus operator on full tables, returning a row per document, word or phrase.

`data` contains the tables `documents` (`doc_id`, `text`, `lang`), `labels` (`doc_id`, `quality`)
and `embeddings` (`vec_id`, `embedding`). Texts and token ids are reported as digests.
"""

import hashlib
import os

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, sha2, size

from sylvamix.llm.bpe import BytePairCodec, map_ids
from sylvamix.llm.collocations import CollocationFinder
from sylvamix.llm.exact_dedup import mark_duplicates
from sylvamix.llm.frames import text_or_empty
from sylvamix.llm.language import LanguageProfiles
from sylvamix.llm.licenses import LicenseScanner
from sylvamix.llm.line_dedup import drop_repeated_lines
from sylvamix.llm.line_runs import LineRunStore
from sylvamix.llm.near_dedup import NearDuplicateDetector
from sylvamix.llm.packing import pack
from sylvamix.llm.quality import QualityClassifier
from sylvamix.llm.sharding import assign_shards, record_size, text_key
from sylvamix.llm.spelling import SpellingVariants, extract_words
from sylvamix.llm.token_files import read_token_documents, write_token_files
from sylvamix.llm.token_pieces import tokenize_into_pieces
from sylvamix.llm.top_k import InnerProductSearch, quantize_vector
from sylvamix.runtime import materialize, ensure_parallelism
from sylvamix.sources.output import Output
from sylvamix.sources.tables import InputPaths, table_path

MIN_QUALITY = 0.3
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"
BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"


def read_corpus(spark: SparkSession, data: InputPaths, table: str) -> DataFrame:
    """Read all columns of a Parquet table, repartitioning across cores if it has too few splits."""
    return ensure_parallelism(spark.read.parquet(table_path(data, table)))


def resolve_tokenizer_path(name: str) -> str:
    """Return `name` if it is an absolute path, otherwise resolve it against TOKENIZER_DIR."""
    return (
        name if os.path.isabs(name) else os.path.join(os.environ["TOKENIZER_DIR"], name)
    )


def document_shards(
    spark: SparkSession, data: InputPaths, n_shards: int = 8
) -> DataFrame:
    """Assign documents to shards of roughly equal byte size, and number them within each shard.

    Texts are read once and never shuffled: only their keys, sizes and checksums are sharded.
    """
    metadata = spark.read.parquet(table_path(data, "documents")).select(
        "doc_id",
        text_key().alias("key"),
        record_size().alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
    )
    return assign_shards(
        materialize(metadata), n_shards, col("key"), col("size")
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def document_quality(
    spark: SparkSession,
    data: InputPaths,
    min_score: float = MIN_QUALITY,
    max_train_rows: int = 50_000,
) -> DataFrame:
    """Score the quality of every document, training on the labels of 80% of the ids."""
    docs = read_corpus(spark, data, "documents")
    held_out = _in_fold(0, of=5)
    labels = spark.read.parquet(table_path(data, "labels")).filter(~held_out)
    scored = QualityClassifier.fit(docs, labels, max_train_rows).score(docs)
    predicted = (col("score") >= min_score).cast("int")
    return scored.select("doc_id", held_out, "score", predicted.alias("predicted"))


def document_copies(
    spark: SparkSession, data: InputPaths, keep: str = "largest"
) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and identify the row to keep in each group."""
    marked = mark_duplicates(read_corpus(spark, data, "documents"), keep)
    digest = sha2("content", 256).alias("text_sha256")
    return marked.select("doc_id", "keep_id", "group_size", "kept", digest)


def embedding_neighbors(
    spark: SparkSession,
    data: InputPaths,
    k: int = 10,
    query_every: int = 100,
    scale: int = 1024,
) -> DataFrame:
    """Find the top `k` inner products for each vector whose id is a multiple of `query_every`.

    Components are multiplied by `scale` and rounded down, so that scores and ties are exact.
    """
    vector = quantize_vector(col("embedding"), scale).alias("vector")
    vectors = read_corpus(spark, data, "embeddings").select("vec_id", vector)
    return InnerProductSearch(k).run(
        vectors.filter(col("vec_id") % query_every == 0), vectors
    )


def document_repeated_lines(
    spark: SparkSession, data: InputPaths, runs: str | None = None, min_chars: int = 10
) -> DataFrame:
    """Drop and count the lines that also appear in a document with a smaller id.

    Pass the same `runs` directory for each new batch to also deduplicate against earlier batches.
    """
    docs = read_corpus(spark, data, "documents")
    cleaned = drop_repeated_lines(docs, LineRunStore(spark, runs), min_chars=min_chars)
    digest = sha2(text_or_empty(), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest)


def document_languages(
    spark: SparkSession, data: InputPaths, profile_size: int = 400
) -> DataFrame:
    """Predict the language of every document, training on 75% of the ids."""
    docs = read_corpus(spark, data, "documents")
    held_out = _in_fold(2, of=4)
    profiles = LanguageProfiles.fit(docs.filter(~held_out), profile_size)
    return profiles.identify(docs).select("doc_id", held_out, "lang_pred", "score")


def document_near_copies(
    spark: SparkSession, data: InputPaths, similarity: float = 0.8
) -> DataFrame:
    """Label each near-duplicate cluster with its smallest id, and flag that document as kept."""
    marked = NearDuplicateDetector(similarity).mark(
        read_corpus(spark, data, "documents")
    )
    return marked.select(
        "doc_id", "class_id", (col("doc_id") == col("class_id")).alias("kept")
    )


def document_byte_pair_tokens(
    spark: SparkSession, data: InputPaths, ranks: str = BYTE_RANKS_FILE
) -> DataFrame:
    """Encode every document using the BPE `ranks` file, then decode the ids as a round trip."""
    codec = BytePairCodec.load(resolve_tokenizer_path(ranks))
    ids = col("ids")
    return codec.encode(read_corpus(spark, data, "documents")).select(
        "doc_id",
        size(ids).cast("bigint").alias("n_tokens"),
        map_ids(ids, _hash_ids, "string").alias("ids_sha256"),
        sha2(codec.decode(ids), 256).alias("decoded_sha256"),
    )


def document_licenses(spark: SparkSession, data: InputPaths) -> DataFrame:
    """List the license families whose notices appear in each document."""
    docs = read_corpus(spark, data, "documents")
    return LicenseScanner.fit(docs).scan(docs).select("doc_id", "licenses", "suspected")


def document_sequences(
    spark: SparkSession,
    data: InputPaths,
    tokenizer: str = WORD_TOKENIZER_FILE,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenize all documents and pack them into sequences of at most `capacity` tokens."""
    docs = read_corpus(spark, data, "documents")
    pieces = tokenize_into_pieces(
        docs, resolve_tokenizer_path(tokenizer), capacity, END_OF_DOCUMENT
    )
    return pack(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity)


def spelling_variants(
    spark: SparkSession,
    data: InputPaths,
    min_length: int = 5,
    min_count: int = 3,
    min_ratio: float = 2,
) -> DataFrame:
    """Link each word to a much more frequent spelling one edit away, and resolve its root."""
    words = extract_words(read_corpus(spark, data, "documents"))
    return SpellingVariants(min_length, min_count, min_ratio).group(words)


def document_token_files(
    spark: SparkSession,
    data: InputPaths,
    out: str | None = None,
    tokenizer: str = BYTE_TOKENIZER_FILE,
    sequence_length: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Write the token ids of all documents as Arrow files under `out`, and read them back.

    Returns one row per stored document, with its global `start` offset, `n_tokens` and checksum.
    """
    output_dir = Output(spark, out, "document_token_files").folder
    docs = spark.read.parquet(table_path(data, "documents"))
    write_token_files(
        docs,
        output_dir,
        resolve_tokenizer_path(tokenizer),
        sequence_length,
        END_OF_DOCUMENT,
    )
    stored_docs = read_token_documents(spark, output_dir)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def phrase_collocations(
    spark: SparkSession,
    data: InputPaths,
    max_words: int = 5,
    min_count: int = 100,
    n_best: int = 2000,
) -> DataFrame:
    """Rank each language's frequent phrases by the association score of their weakest split."""
    return CollocationFinder(max_words, min_count).best(
        read_corpus(spark, data, "documents"), n_best
    )


def _hash_ids(ids: pa.Array) -> pa.Array:
    serialized = pc.binary_join(ids.cast(pa.list_(pa.string())), " ")
    return pa.array(hashlib.sha256(text.as_buffer()).hexdigest() for text in serialized)


def _in_fold(fold: int, of: int) -> Column:
    """Return a `held_out` flag based on a checksum of `doc_id`. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold).alias("held_out")
