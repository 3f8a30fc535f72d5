"""Exploratory analysis job: computes chart data for the processed master without rendering any plots."""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from sightline.functions.columns import numeric_columns, quote_column_name
from sightline.jobs.reports import publish
from sightline.operators import distributions
from sightline.operators.correlation import correlations
from sightline.operators.ordering import with_row_number, rank_top_n
from sightline.operators.quantiles import value_counts
from sightline.session import run_concurrently
from sightline.sources import files
from sightline.sources.csv_files import read_csv
from sightline.sources.schemas import PROCESSED_MASTER
from sightline.sources.tables import require_columns
from sightline.workspace import scratch_scope, stage

_BIN_MEASURES = ("bin_low", "bin_high", "visits")
_BOX_MEASURES = (
    "visits",
    "q1",
    "median",
    "q3",
    "whisker_low",
    "whisker_high",
    "outliers_low",
    "outliers_high",
)

# Maps each analysis to its row label expression and the measure columns included in the overview.
_OVERVIEW_COLUMNS = {
    "rating_histogram": ("bin", _BIN_MEASURES),
    "rating_density": ("point", ("x", "height")),
    "visit_mode_counts": ("visit_mode", ("visits",)),
    "top_attractions": ("attraction_id", ("rank", "visits")),
    "user_activity_histogram": ("bin", _BIN_MEASURES),
    "correlation_matrix": ("concat(column_a, ':', column_b)", ("r",)),
    "rating_vs_popularity": ("point", ("popularity", "rating", "visits")),
    "rating_box_stats": ("visit_mode", _BOX_MEASURES),
}


def explore_master(
    spark: SparkSession, processed_csv: str, output_folder: str
) -> dict[str, DataFrame]:
    """Write one table per analysis and return them by name.

    Z-scores and encoded labels are analyzed as is. The two visit mode analyses are skipped if
    the input has no ``visit_mode`` column.
    """
    master_df = read_csv(spark, processed_csv, PROCESSED_MASTER)
    required_cols = (
        "attraction_id",
        "rating",
        "user_total_visits",
        "attraction_total_visits",
    )
    require_columns(master_df, "The processed master", required_cols)
    with scratch_scope(spark):
        numeric_df = stage(
            master_df.select(
                *map(
                    quote_column_name,
                    numeric_columns(master_df, exclude=["source_row"]),
                )
            ),
            "processed",
        )
        analyses = _build_analyses(numeric_df)
        write_tasks = [
            lambda name=name: files.write_table(analyses[name](), output_folder, name)
            for name in analyses
        ]
        *tables, row_count = run_concurrently(spark, *write_tasks, numeric_df.count)
    report = {
        "rows": row_count,
        "columns": len(master_df.columns),
        "analyses": list(analyses),
    }
    publish(spark, output_folder, "exploration_report", report)
    return dict(zip(analyses, tables))


def build_overview(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot and union the analysis tables, with one row per ``analysis``, ``item`` and ``measure``."""

    def unpivot_analysis(name: str) -> DataFrame:
        item_expr, measures = _OVERVIEW_COLUMNS[name]
        measure_exprs = (f"double({measure}) AS {measure}" for measure in measures)
        wide_df = tables[name].selectExpr(
            f"'{name}' AS analysis", f"string({item_expr}) AS item", *measure_exprs
        )
        return wide_df.unpivot(["analysis", "item"], None, "measure", "value")

    return reduce(DataFrame.union, map(unpivot_analysis, tables))


def _build_analyses(df: DataFrame) -> dict[str, Callable[[], DataFrame]]:
    rating_counts_df = value_counts(df, "rating")

    def compute_top_attractions() -> DataFrame:
        popularity_df = df.groupBy("attraction_id").agg(
            F.max("attraction_total_visits").alias("visits")
        )
        return rank_top_n(popularity_df, 10, [desc("visits"), "attraction_id"])

    def compute_user_activity_histogram() -> DataFrame:
        return distributions.histogram(
            value_counts(df, "user_total_visits"), distributions.ACTIVITY_BINS
        )

    def compute_rating_vs_popularity() -> DataFrame:
        points_df = (
            df.groupBy("attraction_total_visits", "rating")
            .count()
            .toDF("popularity", "rating", "visits")
        )
        return with_row_number(
            stage(points_df, "points"), "point", ["popularity", "rating"]
        )

    analyses = {
        "rating_histogram": lambda: distributions.histogram(
            rating_counts_df, distributions.RATING_BINS
        ),
        "rating_density": lambda: distributions.density(rating_counts_df),
        "top_attractions": compute_top_attractions,
        "user_activity_histogram": compute_user_activity_histogram,
        "correlation_matrix": lambda: correlations(df, df.columns),
        "rating_vs_popularity": compute_rating_vs_popularity,
    }
    if "visit_mode" in df.columns:
        analyses["visit_mode_counts"] = lambda: distributions.ranked_counts(
            df, "visit_mode"
        )
        analyses["rating_box_stats"] = lambda: distributions.box_statistics(
            df, "visit_mode", "rating"
        )
    return analyses
