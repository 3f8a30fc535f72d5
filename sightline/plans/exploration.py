"""Exploratory queries over the visits. All except ``exploration_report`` use unscaled values."""

from pyspark.sql import DataFrame, SparkSession

from sightline.functions.columns import numeric_columns, quote_column_name
from sightline.jobs.explore import explore_master, build_overview
from sightline.jobs.preprocess import PROCESSED
from sightline.models.preprocessor import preprocess
from sightline.operators import aggregates, distributions
from sightline.operators.correlation import correlations
from sightline.operators.joins import snowflake_join
from sightline.operators.master import VISIT_MODE, prepare_lookups
from sightline.operators.quantiles import value_counts
from sightline.plans import inputs
from sightline.sources.csv_files import write_csv
from sightline.sources.tables import read_tables
from sightline.workspace import new_scratch_path, stage


def top_attractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most visited attractions with their locations and ratings."""
    lookups = read_tables(spark, data_dir, ["attractions", "cities", "countries"])
    return aggregates.most_visited(inputs.load_keyed_visits(spark, data_dir), lookups)


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of ratings with 30 equal-width bins."""
    rating_counts_df = value_counts(inputs.load_keyed_visits(spark, data_dir), "rating")
    return distributions.histogram(rating_counts_df, distributions.RATING_BINS)


def rating_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a density estimate of the ratings, evaluated at 200 points."""
    return distributions.density(
        value_counts(inputs.load_keyed_visits(spark, data_dir), "rating")
    )


def visit_mode_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits per visit mode, ranked by descending frequency."""
    ranked_df = distributions.ranked_counts(
        inputs.load_keyed_visits(spark, data_dir), "visit_mode"
    )
    joined_df, _ = snowflake_join(
        ranked_df,
        prepare_lookups(read_tables(spark, data_dir, ["visit_modes"])),
        [VISIT_MODE],
    )
    return joined_df.select("visit_mode", "visit_mode_name", "visits", "rank")


def user_activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 40-bin histogram of visits, binned by the user's total visit count."""
    activity_df = distributions.visits_by_user_activity(
        inputs.load_keyed_visits(spark, data_dir)
    )
    return distributions.histogram(activity_df, distributions.ACTIVITY_BINS)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return correlations between the master table's numeric columns, using pairwise-complete observations."""
    master_df = inputs.master(spark, data_dir)
    numeric_cols = numeric_columns(master_df, exclude=["source_row"])
    return correlations(
        stage(master_df.select(*map(quote_column_name, numeric_cols)), "numbers"),
        numeric_cols,
    )


def rating_vs_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits for each distinct pair of rating and attraction popularity."""
    return distributions.ratings_by_popularity(
        inputs.load_keyed_visits(spark, data_dir)
    )


def rating_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics of the ratings per visit mode."""
    return distributions.box_statistics(
        inputs.load_keyed_visits(spark, data_dir), "visit_mode", "rating"
    )


def origin_destination_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visit count, traveler count and mean rating per home and destination country pair."""
    lookups = read_tables(
        spark, data_dir, ["travelers", "attractions", "cities", "countries"]
    )
    return aggregates.country_flows(inputs.load_valid_visits(spark, data_dir), lookups)


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the exploration job on the preprocessed master table and return all its statistics in one table."""
    output_dir = new_scratch_path(spark, "exploration")
    processed_df = preprocess(
        stage(inputs.simulate_master_csv_round_trip(spark, data_dir), "master")
    )
    return build_overview(
        explore_master(
            spark, write_csv(processed_df, output_dir, PROCESSED), output_dir
        )
    )
