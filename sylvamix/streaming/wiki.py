"""Incrementally update pages and term statistics as wiki exports are published.

The current version of a title has the latest revision time. Null timestamps sort first, and the
greatest text breaks ties, so updates are order-independent and idempotent. An empty version is a
tombstone: it deletes the page but stays in the table so that older versions cannot restore it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct, xxhash64

from sylvamix.datasets import wiki
from sylvamix.functions.columns import unpack_struct
from sylvamix.functions.times import day_of
from sylvamix.operators.terms import term_counts, term_totals
from sylvamix.runtime import materialize, ensure_parallelism, shrink_and_repartition
from sylvamix.sources.exports import split_into_pages
from sylvamix.sources.output import Output
from sylvamix.sources.store import Store, Table
from sylvamix.sources.tables import InputPaths, read_parquet, read_table
from sylvamix.streaming.merging import (
    insert_if_absent,
    max_by_key,
    read_max_by_key,
    read_matching_rows,
    sum_by_key,
)
from sylvamix.streaming.runner import (
    FILES_PER_BATCH,
    UpdateFn,
    apply_deliveries,
    apply_stream,
    read_stream,
)


def _merge_term_deltas(changes: DataFrame) -> DataFrame:
    """Sum the deltas per term and drop terms whose counts net to zero."""
    return sum_by_key("term")(changes).filter((col("df") != 0) | (col("n_total") != 0))


PAGE_TABLES = {
    "pages": Table(
        "title string, revised_at timestamp_ntz, text string", max_by_key("title")
    ),
}
VOCABULARY_TABLES = {
    "versions": Table(
        "title string, revised_at timestamp_ntz, digest bigint, bucket int",
        partition_by="bucket",
    ),
    "pages": Table(
        "title string, revised_at timestamp_ntz, text string, "
        "terms array<struct<term string, n bigint>>, bucket int",
        max_by_key("title"),
        partition_by="bucket",
    ),
    "totals": Table("term string, df bigint, n_total bigint", _merge_term_deltas),
}
DAILY_TERM_TABLES = {
    "exports": Table("dump_id bigint"),
    "counts": Table(
        "published_day date, term string, df bigint, n_total bigint",
        sum_by_key("published_day", "term"),
    ),
}


def wiki_page_upsert(
    spark: SparkSession,
    data: InputPaths,
    out: str | None = None,
    *,
    days_per_delivery: int = 14,
) -> DataFrame:
    """Maintain a table of current pages by upserting later exports into `wiki_pages` by title."""
    store = Output(spark, out, "wiki_page_upsert").store(PAGE_TABLES)
    _apply_versions(
        spark, data, days_per_delivery, store, lambda batch: store.add("pages", batch)
    )
    return read_max_by_key(store, "pages", "title").filter(
        col("text").rlike(wiki.VISIBLE_CHARACTER)
    )


def wiki_vocabulary_refresh(
    spark: SparkSession,
    data: InputPaths,
    out: str | None = None,
    *,
    days_per_delivery: int = 14,
    n_buckets: int = 16,
) -> DataFrame:
    """Incrementally update each term's `df` and `n_total` as pages are added, changed and emptied.

    Only versions that replace the stored one are tokenized. Their term counts are added to the
    totals and those of the previous versions are subtracted. The dictionary and stop list must not
    change between runs with the same `out`.

    Titles are hashed into `n_buckets` partitions. A narrow version index filters out stale and
    duplicate pages, so stored texts and terms are read only for titles that may change.
    """
    output = Output(spark, out, "wiki_vocabulary_refresh")
    store = output.store(VOCABULARY_TABLES, n_buckets=n_buckets)
    lexicon = wiki.read_lexicon(spark, data)
    index_columns = {
        "digest": xxhash64("text"),
        "bucket": pmod(F.hash("title"), lit(n_buckets)),
    }

    def update(versions: DataFrame) -> None:
        latest = materialize(max_by_key("title")(versions).withColumns(index_columns))
        incoming = materialize(_filter_new_versions(store, latest))
        version = struct("revised_at", "text")
        stored = read_matching_rows(store, "pages", incoming, "title").select(
            "title", version.alias("old_version"), col("terms").alias("old_terms")
        )
        changed = materialize(
            incoming.join(stored, "title", "left").filter(
                col("old_version").isNull() | (version > col("old_version"))
            )
        )
        store.add("versions", changed)
        pages = shrink_and_repartition(
            changed.drop("old_version", "old_terms"), "title"
        )
        additions = store.add(
            "pages",
            pages.join(
                wiki.build_page_bags_of_words(pages, ["title"], lexicon), "title"
            ),
        )
        retractions = changed.select(
            col("old_terms").alias("terms"), lit(-1).alias("df")
        )
        deltas = term_counts(retractions.union(additions.select("terms", lit(1))))
        store.add("totals", deltas.withColumn("n_total", col("df") * col("n")))

    _apply_versions(spark, data, days_per_delivery, store, update)
    return store.read("totals")


def stream_wiki_daily_terms(
    spark: SparkSession,
    data: InputPaths,
    out: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Compute document frequency and total occurrences per publication day and term.

    Each revision counts as a separate page. Each export file is counted once, and only its
    complete pages are included.
    """
    store = Output(spark, out, "stream_wiki_daily_terms").store(DAILY_TERM_TABLES)
    lexicon = wiki.read_lexicon(spark, data)

    def update(exports: DataFrame) -> None:
        new_dump_ids = insert_if_absent(
            store, "exports", exports.select("dump_id"), "dump_id"
        )
        dated_exports = exports.withColumn("published_day", day_of("published_at"))
        pages = wiki.parse_exports(dated_exports).join(
            new_dump_ids, "dump_id", "left_semi"
        )
        bags = wiki.build_page_bags_of_words(
            pages, ["dump_id", "page_no", "published_day"], lexicon
        )
        store.add("counts", term_totals(bags, "published_day"))

    apply_stream(read_stream(spark, data, "wiki_dumps", files_per_batch), store, update)
    return store.read("counts")


def _filter_new_versions(store: Store, versions: DataFrame) -> DataFrame:
    """Drop `versions` that are already indexed or superseded by a later indexed version."""
    # Wrapped in a struct, null timestamps compare equal and sort before all non-null ones.
    revision_time = struct("revised_at")
    indexed = read_matching_rows(store, "versions", versions, "title").select(
        "title", revision_time, "digest"
    )
    indexed = indexed.toDF("known_title", "known_time", "known_digest")
    is_duplicate = (col("known_time") == revision_time) & (
        col("known_digest") == col("digest")
    )
    is_stale_or_duplicate = (col("known_title") == col("title")) & (
        (col("known_time") > revision_time) | is_duplicate
    )
    return versions.join(indexed, is_stale_or_duplicate, "left_anti")


def _apply_versions(
    spark: SparkSession,
    data: InputPaths,
    days_per_delivery: int,
    store: Store,
    update: UpdateFn,
) -> None:
    """Call `update` once with the page versions in `wiki_pages`, then with each delivery's."""

    def parse_and_update(files: DataFrame) -> None:
        pages = wiki.parse_pages(
            split_into_pages(ensure_parallelism(files.select("xml")))
        )
        versions = pages.select(
            unpack_struct(struct(wiki.title(), wiki.revised_at(), "text"))
        )
        update(versions.dropna(subset="title").fillna("", "text"))

    store.apply(
        "wiki_pages",
        "loaded",
        lambda: parse_and_update(read_table(spark, data, "wiki_pages")),
    )
    exports = read_parquet(spark, data, "wiki_dumps")
    apply_deliveries(
        exports, "dump_id", "published_at", days_per_delivery, store, parse_and_update
    )
