"""Streaming inference on prediction requests using the stored random forest."""

from pyspark.sql import DataFrame, SparkSession

from sylvamix.datasets.cover import parse_requests, read_stored_forest
from sylvamix.operators.records import is_ok
from sylvamix.runtime import cached
from sylvamix.sources.output import Output
from sylvamix.sources.store import Table
from sylvamix.sources.tables import InputPaths
from sylvamix.streaming.merging import max_by_key, read_max_by_key
from sylvamix.streaming.runner import FILES_PER_BATCH, apply_stream, read_stream

ANSWER_TABLES = {
    "answers": Table(
        "request_id bigint, sent_at timestamp_ntz, line string, prediction int, votes int",
        max_by_key("request_id"),
    ),
    "rejected": Table(
        "request_id bigint, sent_at timestamp_ntz, outcome string, line string"
    ),
}


def stream_request_prediction_upsert(
    spark: SparkSession,
    data: InputPaths,
    out: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert one prediction per request, handling retries and out-of-order corrections.

    The version with the latest `sent_at` is kept. Null timestamps sort first, and ties are broken
    by the greatest `line`. Malformed versions are written to the `rejected` table and do not
    affect the predictions.
    """
    store = Output(spark, out, "stream_request_prediction_upsert").store(ANSWER_TABLES)
    forest = read_stored_forest(spark, data)

    def process_batch(batch_df: DataFrame) -> None:
        with cached(parse_requests(batch_df)) as requests:
            store.add("rejected", requests.filter(~is_ok()))
            store.add("answers", forest.vote(requests.filter(is_ok())))

    apply_stream(
        read_stream(spark, data, "cover_requests", files_per_batch),
        store,
        process_batch,
    )
    return read_max_by_key(store, "answers", "request_id")
