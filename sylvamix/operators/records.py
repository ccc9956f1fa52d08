"""Parsing and validation of delimited lines, with a quarantine for invalid records."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    assert_true,
    col,
    count_if,
    format_string,
    size,
    struct,
    when,
)

from sylvamix.functions.columns import unpack_struct
from sylvamix.functions.fields import split_fields, to_numbers
from sylvamix.functions.vectors import select_elements
from sylvamix.sources.output import Output

OK = "ok"


def parse_records(
    lines_df: DataFrame,
    widths: Collection[int] | None = None,
    numeric: Sequence[int] | None = None,
) -> DataFrame:
    """Parse each `line`, adding its `fields`, numeric `values` and validation `outcome`.

    `widths` lists the allowed field counts and `numeric` the indices of fields that must be numeric.
    By default any field count is allowed and all fields must be numeric. The outcome is the first
    failed check ('empty', 'width', 'number'), or 'ok'. `values` is null unless the outcome is 'ok'.
    """
    n_fields = size("fields")
    has_valid_width = (
        n_fields.isin(*widths) if widths else n_fields > max(numeric or [0])
    )
    numeric_fields = select_elements("fields", numeric) if numeric else col("fields")
    outcome = (
        when(n_fields == 0, "empty")
        .when(~has_valid_width, "width")
        .when(col("values").isNull(), "number")
        .otherwise(OK)
    )
    return (
        lines_df.withColumn("fields", split_fields("line"))
        .withColumn("values", when(has_valid_width, numeric_fields))
        .withColumn("values", to_numbers("values"))
        .select(
            *lines_df.columns,
            unpack_struct(struct("fields", "values", outcome.alias("outcome")))
        )
    )


def is_ok() -> Column:
    """Return a predicate for records that have passed every check so far."""
    return col("outcome") == OK


def validate_records(df: DataFrame, condition: Column, reason: str) -> DataFrame:
    """Set `outcome` to `reason` for records that fail `condition`, preserving earlier failures."""
    outcome = when(~is_ok(), col("outcome")).when(condition, OK).otherwise(reason)
    return df.withColumn("outcome", outcome)


def load_records(
    df: DataFrame,
    source_cols: Sequence[str],
    parsed_cols: Sequence[str],
    output: Output,
    strict: bool = False,
) -> DataFrame:
    """Write records in a single pass, partitioned by outcome, and return the written table.

    `records/outcome=ok` holds the typed records, with `source_cols` and `parsed_cols`. The other
    partitions hold quarantined records, with `source_cols` and the raw `line`. Accepted and
    rejected counts are reported as `line_counts`. With `strict`, an invalid line fails the job and
    nothing is written.
    """
    if strict:
        error_message = format_string("bad line (%s): %s", "outcome", "line")
        df = df.filter(assert_true(is_ok(), error_message).isNull())
    observed_df, observation = _observe_outcome_counts(
        _select_output_columns(df, source_cols, parsed_cols)
    )
    stored_df = output.table("records", observed_df, partition_by=["outcome"])
    output.report("line_counts", observation.get)
    return stored_df.select(*source_cols, "outcome", *parsed_cols)


def quarantine_invalid_records(
    df: DataFrame,
    source_cols: Sequence[str],
    parsed_cols: Sequence[str],
    output: Output,
) -> DataFrame:
    """Write invalid records to `rejected`, report `line_counts`, and return all records.

    The result has `source_cols`, `outcome` and `parsed_cols` (null for invalid records). It is
    staged as Parquet in the shared directory, so later passes can prune columns and skip parsing.
    """
    observed_df, observation = _observe_outcome_counts(
        _select_output_columns(df, source_cols, parsed_cols)
    )
    staged_df = Output.scratch(df.sparkSession).table("records", observed_df)
    output.table(
        "rejected", staged_df.filter(~is_ok()).drop(*parsed_cols).hint("rebalance")
    )
    output.report("line_counts", observation.get)
    return staged_df.select(*source_cols, "outcome", *parsed_cols)


def keep_valid_records(
    df: DataFrame,
    source_cols: Sequence[str],
    parsed_cols: Sequence[str],
    output: Output,
) -> DataFrame:
    """Run `quarantine_invalid_records` and return only the valid records."""
    return (
        quarantine_invalid_records(df, source_cols, parsed_cols, output)
        .filter(is_ok())
        .drop("outcome")
    )


def _select_output_columns(
    df: DataFrame, source_cols: Sequence[str], parsed_cols: Sequence[str]
) -> DataFrame:
    """Select parsed values for valid records and the raw `line` for invalid ones.

    If `line` is in `source_cols`, it is kept for all records.
    """
    typed_cols = [when(is_ok(), col(name)).alias(name) for name in parsed_cols]
    raw_line_cols = (
        [] if "line" in source_cols else [when(~is_ok(), col("line")).alias("line")]
    )
    return df.select(*source_cols, "outcome", *typed_cols, *raw_line_cols)


def _observe_outcome_counts(df: DataFrame) -> tuple[DataFrame, Observation]:
    """Attach an observation that counts accepted and rejected records as `df` is written."""
    observation = Observation()
    counts = count_if(is_ok()).alias("accepted"), count_if(~is_ok()).alias("rejected")
    return df.observe(observation, *counts), observation
