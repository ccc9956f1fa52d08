"""Similarity search, latent semantic analysis, clustering and classification of wiki pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    get,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from sylvamix.datasets import wiki
from sylvamix.operators.bagging import RandomForest
from sylvamix.operators.concepts import Concepts
from sylvamix.operators.document_groups import with_class_similarities, spherical_kmeans
from sylvamix.operators.kmeans import MAX_ITERATIONS
from sylvamix.operators.neighbors import N_RECALL_QUERIES, CellIndex, has_nonzero_norm
from sylvamix.operators.ranking import top_per_group
from sylvamix.operators.sampling import in_sample
from sylvamix.operators.similarity import Hashing, similar_pairs
from sylvamix.operators.term_space import TermSpace
from sylvamix.operators.trees import (
    MAX_TRAIN_ROWS,
    ClassNames,
    FeatureLayout,
    TreeSettings,
)
from sylvamix.runtime import DEFAULT_SEED, materialize
from sylvamix.sources.output import Output
from sylvamix.sources.tables import InputPaths


def wiki_related_pages(
    spark: SparkSession,
    data: InputPaths,
    out: str | None = None,
    *,
    min_cosine: float = 0.4,
    n_draws: int = 2,
    n_buckets: int | None = None,
    every_copy: bool = True,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Find pairs of related pages by the cosine similarity of their TF-IDF vectors.

    Returned similarities are exact, and recall is about 99%. For heavily duplicated pages, disable
    `every_copy` to pair each duplicate only with the first page in its duplicate group.

    Each page is hashed into `n_buckets` buckets, each keyed by `n_draws` of its terms; both values
    are reported as `hashing`. More draws reduce random collisions in a large corpus. By default,
    the number of buckets grows with the number of draws to maintain recall.
    """
    hashing = Hashing.of(min_cosine, n_draws, n_buckets, seed)
    Output(spark, out, "wiki_related_pages").report("hashing", hashing._asdict())
    weights = wiki.read_corpus(spark, data).weights()
    pairs = similar_pairs(weights, "page_id", min_cosine, every_copy, hashing)
    return pairs.toDF("page_a", "page_b", "cosine")


def wiki_latent_concepts(
    spark: SparkSession,
    data: InputPaths,
    out: str | None = None,
    *,
    n_concepts: int = 20,
    top: int = 10,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the wiki's dominant latent concepts, with their singular values and top terms.

    Concepts are the singular vectors of the page-by-term TF-IDF matrix, with rows L2-normalized.
    The `term_vectors` and `page_coordinates` tables hold one array element per concept.
    """
    output = Output(spark, out, "wiki_latent_concepts")
    term_space = TermSpace.of(wiki.read_corpus(spark, data), "page_id")
    concepts = Concepts.fit(term_space, n_concepts, seed)
    term_vectors = output.table(
        "term_vectors", concepts.term_vectors.table.select("term", "vector")
    )
    output.table("page_coordinates", concepts.coordinates(term_space))

    loadings = term_vectors.select(
        "term", posexplode("vector").alias("concept", "entry")
    )
    top_terms = top_per_group(
        loadings, ["concept"], [F.abs("entry").desc(), "term"], top
    )
    singular_values = lit(concepts.singular_values).cast("array<double>")
    return (
        top_terms.groupBy("concept")
        .agg(sort_array(collect_list(struct("place", "term"))).alias("leading"))
        .select(
            (col("concept") + 1).alias("concept_no"),
            get(singular_values, "concept").alias("singular_value"),
            col("leading.term").alias("top_terms"),
        )
    )


def wiki_related_terms(
    spark: SparkSession,
    data: InputPaths,
    out: str | None = None,
    *,
    n_concepts: int = 20,
    top: int = 10,
    n_probes: int | None = None,
    min_recall: float = 1.0,
    n_trials: int = N_RECALL_QUERIES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Find each term's nearest neighbors by cosine similarity in the latent concept space.

    The search is exact by default: it probes every index cell that could hold a closer term. With
    `min_recall` below 1, the probe count is calibrated to reach that recall on `n_trials` random
    terms and reported in `probing`; `n_probes` sets it explicitly instead. Terms with a zero
    embedding are omitted, and their count is reported in `term_counts`.
    """
    term_space = TermSpace.of(wiki.read_corpus(spark, data), "page_id")
    embeddings = Concepts.fit(term_space, n_concepts, seed).term_positions()
    output = Output(spark, out, "wiki_related_terms")
    output.report("term_counts", _count_directions(embeddings))
    index = CellIndex.of(embeddings, "term", top)
    if n_probes is None:
        calibration = index.calibrate(min_recall, n_trials, seed)
        output.report("probing", calibration._asdict())
        n_probes = calibration.n_probes
    return index.search(n_probes).withColumnRenamed("neighbor", "related_term")


def wiki_nearest_pages(
    spark: SparkSession,
    data: InputPaths,
    out: str | None = None,
    *,
    n_concepts: int = 20,
    top: int = 10,
    min_recall: float = 0.95,
    n_trials: int = N_RECALL_QUERIES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Recommend related pages by finding each page's nearest neighbors in the latent concept space.

    Unlike `wiki_related_pages`, this matches pages that cover the same topic in different words,
    and its output grows linearly with the page count. An exact search for `n_trials` random pages
    calibrates the probe count to reach `min_recall` (1 is exact), as reported in `probing`. Ties
    are broken by lowest ID. Pages with a zero embedding are omitted; `page_counts` reports how
    many, out of all pages with a weighted term.
    """
    term_space = TermSpace.of(wiki.read_corpus(spark, data), "page_id")
    coordinates = Concepts.fit(term_space, n_concepts, seed).coordinates(term_space)
    embeddings = materialize(
        coordinates.select("page_id", col("coordinates").alias("features"))
    )
    output = Output(spark, out, "wiki_nearest_pages")
    output.report("page_counts", _count_directions(embeddings))
    index = CellIndex.of(embeddings, "page_id", top)
    calibration = index.calibrate(min_recall, n_trials, seed)
    output.report("probing", calibration._asdict())
    return index.search(calibration.n_probes).withColumnRenamed(
        "neighbor", "nearby_page_id"
    )


def wiki_page_clusters(
    spark: SparkSession,
    data: InputPaths,
    *,
    k: int = 12,
    max_iterations: int = MAX_ITERATIONS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cluster pages into topics using spherical k-means on their L2-normalized TF-IDF vectors.

    The editor-assigned `category` is included for comparison but is not used in the fit.
    """
    term_space = TermSpace.of(
        wiki.read_corpus(spark, data, "category"), "page_id", ["category"]
    )
    clusters = spherical_kmeans(term_space, k, max_iterations, seed)
    return term_space.documents.select("page_id", "category").join(clusters, "page_id")


def wiki_category_forest(
    spark: SparkSession,
    data: InputPaths,
    *,
    n_trees: int = 20,
    max_depth: int = 30,
    held_out: float = 0.2,
    max_train_rows: int = MAX_TRAIN_ROWS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train a random forest on editor-assigned categories and predict a category for every page.

    `subset` is 'train', 'test' or 'unlabelled'. A page's features are the mean cosine similarities
    of its full TF-IDF vector to the training pages of each category. Training uses at most
    `max_train_rows` pages. The test pages are held out for evaluation.
    """
    corpus = wiki.read_corpus(spark, data, "category")
    subset = (
        when(col("category").isNull(), "unlabelled")
        .when(in_sample("page_id", held_out, seed), "test")
        .otherwise("train")
    )
    pages = corpus.bags.select("page_id", "category")
    is_train = col("subset") == "train"
    pages = pages.withColumn("subset", subset)
    classes = ClassNames.of(pages.filter(is_train), "category")
    n_classes = max(len(classes.names), 1)
    labelled_df = pages.withColumn("label", when(is_train, classes.encode("category")))
    features_df = with_class_similarities(
        TermSpace.of(corpus, "page_id"), labelled_df, n_classes
    )

    train_df = materialize(
        features_df.filter(is_train).withColumn("features", col("fair_features"))
    )
    layout = FeatureLayout(n_features=n_classes, n_classes=n_classes)
    settings = TreeSettings("gini", max_depth, max_bins=32)
    estimator = RandomForest("page_id", layout, settings, n_trees, seed=seed)
    predictions = estimator.fit(train_df, max_train_rows).forest().vote(features_df)
    return predictions.select(
        *pages.columns, classes.decode("prediction").alias("prediction")
    )


def _count_directions(embeddings: DataFrame) -> dict[str, int]:
    counts = embeddings.agg(
        count("*").alias("all"), count_if(~has_nonzero_norm()).alias("omitted")
    )
    return counts.first().asDict()
