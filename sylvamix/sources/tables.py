"""Schemas, path resolution and readers for the jobs' input tables."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from sylvamix.sources.exports import read_export_pages, scan_export_pages
from sylvamix.sources.files import FileSystemClient
from sylvamix.sources.text import read_lines, read_words, scan_lines

# A directory containing `<table>.parquet` for every input, or a mapping of table name to path.
InputPaths = str | Mapping[str, str]

SCHEMAS = {
    "cover_lines": "plot_id bigint, line string",
    "cover_requests": "request_id bigint, sent_at timestamp_ntz, line string",
    "cover_trees": (
        "tree_id bigint, node_no bigint, feature int, threshold double, "
        "left_codes array<int>, leaf_label int"
    ),
    "connection_lines": "conn_id bigint, sensor_id bigint, captured_at timestamp_ntz, line string",
    "connection_centers": "center_id bigint, set_name string, center array<double>",
    "reading_lines": "reading_id bigint, machine_id bigint, received_at timestamp_ntz, line string",
    "nominal_mixture": (
        "component_id bigint, weight double, mean array<double>, cov array<array<double>>"
    ),
    "wiki_pages": "page_id bigint, category string, xml string",
    "wiki_dumps": "dump_id bigint, published_at timestamp_ntz, xml string",
    "wiki_searches": "search_id bigint, phrase string",
    "stop_words": "word string",
    "lemma_forms": "form string, lemma string, tag string",
    "wiki_articles": "page_id bigint, xml string",
    "tagged_forms": "form string, tag string, lemma string",
    "documents": "doc_id bigint, text string",
}

RAW_FILE_READERS = {
    "cover_lines": partial(read_lines, key="plot_id"),
    "cover_requests": partial(read_lines, key="request_id"),
    "connection_lines": partial(read_lines, key="conn_id"),
    "reading_lines": partial(read_lines, key="reading_id"),
    "wiki_pages": read_export_pages,
    "wiki_articles": read_export_pages,
    "stop_words": read_words,
}


def table_path(input_paths: InputPaths, table: str) -> str:
    """Resolve the path of an input table."""
    if not isinstance(input_paths, Mapping):
        return f"{str(input_paths).rstrip('/')}/{table}.parquet"
    if table not in input_paths:
        raise ValueError(f"no path was given for the input {table}")
    return str(input_paths[table]).rstrip("/")


def is_parquet(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a Parquet file or directory, based on file extensions."""
    return path.endswith(".parquet") or (
        FileSystemClient(spark).first_data_file(path) or ""
    ).endswith(".parquet")


def read_parquet(spark: SparkSession, input_paths: InputPaths, table: str) -> DataFrame:
    """Read an input that must be Parquet because its original IDs and timestamps are needed."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(input_paths, table))


def read_table(spark: SparkSession, input_paths: InputPaths, table: str) -> DataFrame:
    """Read an input table from Parquet or, where supported, from raw text or XML files.

    Rows from raw files get content-based keys, and missing columns are filled with nulls.
    """
    path = table_path(input_paths, table)
    if table not in RAW_FILE_READERS or is_parquet(spark, path):
        return read_parquet(spark, input_paths, table)
    raw_df = RAW_FILE_READERS[table](spark, path)
    schema = StructType.fromDDL(SCHEMAS[table])
    missing_cols = {
        field.name: lit(None).cast(field.dataType)
        for field in schema
        if field.name not in raw_df.columns
    }
    return raw_df.withColumns(missing_cols).select(*schema.names)


def read_unkeyed(spark: SparkSession, input_paths: InputPaths, table: str) -> DataFrame:
    """Read only the `line` or `xml` column, skipping the key generation passes over raw files."""
    path = table_path(input_paths, table)
    columns = StructType.fromDDL(SCHEMAS[table]).names
    content_col, scan_fn = (
        ("line", scan_lines) if "line" in columns else ("xml", scan_export_pages)
    )
    if is_parquet(spark, path):
        return read_parquet(spark, input_paths, table).select(content_col)
    return scan_fn(spark, path)


def read_optional(
    spark: SparkSession, input_paths: InputPaths, table: str
) -> DataFrame | None:
    """Read `table` with `read_table`, or return None if the `input_paths` mapping omits it."""
    if isinstance(input_paths, Mapping) and table not in input_paths:
        return None
    return read_table(spark, input_paths, table)
