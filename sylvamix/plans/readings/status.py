"""Univariate mixtures of the reading value, initialized from the status groups.

Component 0 is initialized with the proportion, mean and variance of passed runs, and component 1
with those of failed runs. This makes the fit deterministic and the components interpretable. If
either group is empty, the mixture cannot be initialized and the job returns no rows.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, inline, lit

from sylvamix.datasets import readings
from sylvamix.functions.times import week_start
from sylvamix.functions.vectors import format_record_assignment
from sylvamix.operators import em
from sylvamix.operators.batches import SummationFn, distinct_points, repeated_sums
from sylvamix.operators.grouped_em import fit_per_key
from sylvamix.operators.mixture import MIXTURE_SCHEMA, Mixture, with_component
from sylvamix.operators.periods import iter_periods
from sylvamix.operators.ranking import top_per_group
from sylvamix.operators.records import is_ok, keep_valid_records
from sylvamix.sources.output import Output
from sylvamix.sources.tables import InputPaths

SAVED_COMPONENTS_SCHEMA = f"components array<struct<{MIXTURE_SCHEMA}>>"


def reading_status_mixture_assignment(
    spark: SparkSession,
    data: InputPaths,
    out: str | None = None,
    *,
    max_iterations: int = em.MAX_ITERATIONS,
    tolerance: float = em.TOLERANCE,
) -> DataFrame:
    """Fit the mixture to all readings and write each valid line as `(line,component)`.

    Lines are written to `assignments`. The status group sizes and the initial and fitted
    components are also reported.
    """
    output = Output(spark, out, "reading_status_mixture_assignment")
    parsed_df = readings.read_values(spark, data)
    valid_df = keep_valid_records(
        parsed_df, ["reading_id", "line"], ["features", "status_group"], output
    )
    groups = range(readings.N_STATUS_GROUPS)
    group_sizes = list(
        valid_df.agg(*(count_if(col("status_group") == g) for g in groups)).first()
    )
    empty_groups = [group for group in groups if not group_sizes[group]]
    output.report(
        "status_groups",
        {"n_rows": sum(group_sizes), "sizes": group_sizes, "empty": empty_groups},
    )

    fitted_mixture = None
    with repeated_sums(_histogram(valid_df)) as points:
        if initial_mixture := _init_mixture(points):
            fitted_mixture = em.fit_from_initial(
                points, initial_mixture, em.EmSettings(max_iterations, tolerance)
            ).mixture
            output.report("starting_components", initial_mixture.components())
            output.report("fitted_components", fitted_mixture.components())
    output_line = format_record_assignment("line", "component").alias("out_line")
    assignments = with_component(valid_df, fitted_mixture).select(
        "reading_id", "component", output_line
    )
    return output.text("assignments", assignments, "out_line")


def reading_status_mixture_model(
    spark: SparkSession,
    data: InputPaths,
    out: str | None = None,
    *,
    max_iterations: int = em.MAX_ITERATIONS,
    tolerance: float = em.TOLERANCE,
) -> DataFrame:
    """Fit the mixture, checkpointing each iteration, and return the saved training history.

    `round_no` 0 is the initial model and the highest is the fitted one. `log_likelihood` is the
    total before that iteration's update. A run with the same `out` resumes from the last checkpoint.
    """
    output = Output(spark, out, "reading_status_mixture_model")
    journal = output.journal("iterations", tolerance=tolerance)
    settings = em.EmSettings(max_iterations, tolerance)
    with repeated_sums(
        _histogram(readings.read_values(spark, data).filter(is_ok()))
    ) as points:
        if not journal.last() and (initial_mixture := _init_mixture(points)):
            journal.append(em.Fit(initial_mixture).to_json())
        if checkpoint := journal.last():
            for fit in em.iterate_single_fit(
                points, em.Fit.from_json(checkpoint), settings
            ):
                journal.append(fit.to_json())
    history = journal.read(
        f"iteration int, log_likelihood double, {SAVED_COMPONENTS_SCHEMA}"
    )
    return history.select("*", inline("components")).select(
        col("iteration").alias("round_no"),
        _component_column(),
        *_parameter_columns(),
        "log_likelihood",
    )


def reading_weekly_mixtures(
    spark: SparkSession,
    data: InputPaths,
    out: str | None = None,
    *,
    before: str | None = None,
    max_iterations: int = em.MAX_ITERATIONS,
    tolerance: float = em.TOLERANCE,
) -> DataFrame:
    """Incrementally fit a mixture to each week's readings, warm-starting from the previous week.

    Each week is checkpointed under `weeks`. A run with the same `out` reads only the last saved
    week and later ones, and refits the saved week if it has new rows. Pass a date as `before` to
    exclude its week and all later weeks.
    """
    journal = Output(spark, out, "reading_weekly_mixtures").journal("weeks")
    valid_df = readings.read_values(spark, data).filter(is_ok())
    if checkpoint := journal.last():
        valid_df = valid_df.filter(
            col("received_at") >= lit(date.fromisoformat(checkpoint["week_start"]))
        )
    if before:
        valid_df = valid_df.filter(
            col("received_at") < week_start(lit(date.fromisoformat(before)))
        )

    histograms = _histogram(
        valid_df.withColumn("week", week_start("received_at")), "week"
    )
    for week, histogram in iter_periods(
        histograms, col("week"), F.sum("n").alias("n_rows")
    ):
        metadata = {"week_start": week["start"].isoformat(), "n_rows": week["n_rows"]}
        is_checkpointed = (
            checkpoint and checkpoint["week_start"] == metadata["week_start"]
        )
        if is_checkpointed and checkpoint["n_rows"] >= metadata["n_rows"]:
            continue
        previous_fit = (
            checkpoint and checkpoint["previous" if is_checkpointed else "fit"]
        )
        with repeated_sums(histogram) as points:
            if initial_mixture := (
                em.Fit.from_json(previous_fit).mixture
                if previous_fit
                else _init_mixture(points)
            ):
                fit = em.fit_from_initial(
                    points, initial_mixture, em.EmSettings(max_iterations, tolerance)
                )
                checkpoint = metadata | {"previous": previous_fit, "fit": fit.to_json()}
                journal.append(checkpoint)
    fits = journal.read(
        f"week_start date, n_rows bigint, fit struct<{SAVED_COMPONENTS_SCHEMA}>"
    )
    latest_fits = top_per_group(fits, ["week_start"], [desc("n_rows")], 1)
    return latest_fits.select("*", inline("fit.components")).select(
        "week_start", _component_column(), "n_rows", *_parameter_columns()
    )


def machine_mixtures(
    spark: SparkSession,
    data: InputPaths,
    *,
    max_iterations: int = em.MAX_ITERATIONS,
    tolerance: float = em.TOLERANCE,
) -> DataFrame:
    """Fit a separate mixture for each machine that has both passed and failed runs."""
    valid_df = readings.read_values(spark, data).filter(is_ok())
    n_groups = readings.N_STATUS_GROUPS
    settings = em.EmSettings(max_iterations, tolerance)
    return fit_per_key(
        valid_df, "machine_id", "value", "status_group", n_groups, settings
    )


def machine_status_disagreement(
    spark: SparkSession,
    data: InputPaths,
    *,
    max_iterations: int = em.MAX_ITERATIONS,
    tolerance: float = em.TOLERANCE,
) -> DataFrame:
    """Compare each machine's reported statuses with a mixture fitted across all machines.

    A false pass is a run reported as passed but assigned to the failed component; a false fail is
    the reverse. `disagreement` is the fraction of a machine's runs with either mismatch.
    """
    valid_df = readings.read_values(spark, data).filter(is_ok())
    fitted_mixture = None
    with repeated_sums(_histogram(valid_df)) as points:
        if initial_mixture := _init_mixture(points):
            fitted_mixture = em.fit_from_initial(
                points, initial_mixture, em.EmSettings(max_iterations, tolerance)
            ).mixture
    reported_status = col("status_group")
    is_mismatch = col("component") != reported_status
    return (
        with_component(valid_df, fitted_mixture)
        .groupBy("machine_id")
        .agg(
            count("*").alias("n"),
            count_if(is_mismatch & (reported_status == readings.PASSED)).alias(
                "n_false_pass"
            ),
            count_if(is_mismatch & (reported_status == readings.FAILED)).alias(
                "n_false_fail"
            ),
            (count_if(is_mismatch) / count("*")).alias("disagreement"),
        )
    )


def _histogram(df: DataFrame, *group_cols: str) -> DataFrame:
    return distinct_points(
        df.withColumnRenamed("status_group", "group"), [*group_cols, "group"]
    )


def _init_mixture(points: SummationFn) -> Mixture | None:
    return em.init_from_groups(points, readings.N_STATUS_GROUPS, width=1)


def _component_column() -> Column:
    return col("component_id").cast("int").alias("component")


def _parameter_columns() -> list[Column]:
    return [
        col("weight"),
        col("mean")[0].alias("mean"),
        col("cov")[0][0].alias("variance"),
    ]
