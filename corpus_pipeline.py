"""A five-stage pipeline from raw documents to packed training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the input table directory.
All but the last preserve their input columns, regardless of column names. Every stage processes
texts of any length without truncation, and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from sylvamix.llm.frames import unused_name
from sylvamix.llm.jobs import (
    END_OF_DOCUMENT,
    MIN_QUALITY,
    SEQUENCE_TOKENS,
    WORD_TOKENIZER_FILE,
    read_corpus,
    resolve_tokenizer_path,
)
from sylvamix.llm.language import LanguageProfiles
from sylvamix.llm.line_dedup import drop_repeated_lines
from sylvamix.llm.near_dedup import NearDuplicateDetector
from sylvamix.llm.packing import pack
from sylvamix.llm.quality import QualityClassifier
from sylvamix.llm.token_pieces import tokenize_into_pieces
from sylvamix.runtime import ensure_parallelism
from sylvamix.sources.files import FileSystemClient
from sylvamix.sources.output import Output
from sylvamix.sources.tables import table_path

# Short and mixed texts in known languages score above this; random letters and unknown languages
# do not.
MIN_LANGUAGE_SCORE = 0.3


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled documents in `sf_dir`.

    The score depends only on the text, so duplicate rows and null ids get no special handling.
    Null text is scored as an empty string, and the `MIN_QUALITY` threshold is inclusive.
    """
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    classifier = QualityClassifier.fit(read_corpus(spark, sf_dir, "documents"), labels)
    return classifier.keep_good(ensure_parallelism(docs), MIN_QUALITY)


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that match any language in the `lang` column, regardless of their own label.

    Null texts and texts without letters are dropped, and duplicate rows get the same result. If no
    row has a language label, the profiles are fitted on the documents in `sf_dir` instead.
    """
    docs = ensure_parallelism(docs)
    profiles = LanguageProfiles.fit(docs)
    if not profiles.languages:
        profiles = LanguageProfiles.fit(read_corpus(spark, sf_dir, "documents"))
    return profiles.keep_identified(docs, MIN_LANGUAGE_SCORE)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that also occur in a document with a smaller id, and update `n_chars`.

    No rows are dropped, and null and empty texts are unchanged. Rows that share an id are not
    deduplicated against each other.
    """
    count_columns = unused_name("n_lines"), unused_name("n_dropped")
    cleaned = drop_repeated_lines(ensure_parallelism(docs), counts=count_columns)
    if "n_chars" in docs.columns:
        n_chars = when(col(count_columns[1]) > 0, length("text")).otherwise(
            col("n_chars")
        )
        cleaned = cleaned.withColumn("n_chars", n_chars)
    return cleaned.drop(*count_columns)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster, and deduplicate identical rows.

    Null and empty texts form one cluster. Texts are compared as received, so a near-duplicate whose
    shared lines were removed by the previous stage may no longer match its original.
    """
    return NearDuplicateDetector().drop(ensure_parallelism(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token `ids` and position in a packed sequence.

    A null or empty text yields one piece with only the end-of-document token, and a long text is
    split into several. Duplicate rows are packed separately. Other columns are dropped.
    """
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER_FILE)
    pieces = tokenize_into_pieces(
        ensure_parallelism(docs), tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return pack(pieces, SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", filter_quality),
    ("language_id", filter_language),
    ("line_dedup", remove_repeated_lines),
    ("minhash_near_dedup", remove_near_copies),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Apply the stages to `documents`, writing each result as Parquet under `out`.

    An interrupted run resumes after its last completed stage when given the same `out`.
    """
    output = Output(spark, out, "corpus_pipeline")
    journal = output.journal("progress", data=sf_dir)
    state = journal.last() or {"n_done": 0, "path": table_path(sf_dir, "documents")}
    for name, stage in STAGES[state["n_done"] :]:
        path = output.path(name)
        if FileSystemClient(spark).exists(path):
            path = output.path(unused_name(name))
        stage(spark, spark.read.parquet(state["path"]), sf_dir).write.parquet(path)
        state = {"n_done": state["n_done"] + 1, "path": path}
        journal.append(state)
    return spark.read.parquet(state["path"])
