"""Preprocessing that is fitted once and can then be applied to any batch of master rows."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, isnotnull, lit

from sightline.operators import preprocessing
from sightline.operators.cleaning import drop_missing_keys
from sightline.operators.joins import join_lookup
from sightline.operators.master import REPEATED_COLUMN_GROUPS
from sightline.session import run_concurrently
from sightline.sources import pieces
from sightline.workspace import stage

KNOWN_FLAGS = ("user_known", "attraction_known")

_TABLES = ("user_figures", "attraction_figures", "codes")


@dataclass(frozen=True)
class Preprocessor:
    """Fitted state: user and attraction aggregates, category codes, and each column's median and (mean, scale)."""

    user_figures: DataFrame
    attraction_figures: DataFrame
    codes: DataFrame
    medians: dict[str, float]
    moments: dict[str, tuple[float, float]]

    @classmethod
    def fit(cls, master: DataFrame) -> Self:
        """Fit on visits that have a user and an attraction. ``master`` is read several times, so stage it first."""
        visits = drop_missing_keys(master)

        def fit_medians_and_codes() -> tuple[dict[str, float], DataFrame]:
            medians = preprocessing.compute_column_medians(visits)
            return medians, stage(
                preprocessing.build_category_codes(
                    preprocessing.impute_missing(visits, medians)
                ),
                "codes",
            )

        def fit_aggregates_and_moments() -> (
            tuple[DataFrame, DataFrame, dict[str, tuple[float, float]]]
        ):
            users, attractions, moments = preprocessing.compute_visit_features(visits)
            return (
                users,
                attractions,
                {name: (mean, scale) for name, mean, scale in moments.collect()},
            )

        spark = master.sparkSession
        (medians, codes), (*aggregates, moments) = run_concurrently(
            spark, fit_medians_and_codes, fit_aggregates_and_moments
        )
        return cls(*aggregates, codes, medians, moments)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved preprocessor. Raises an error naming the artifact if one is missing."""
        manifest, tables = pieces.load(
            spark, path, _TABLES, "Run the preprocessing job first."
        )
        moments = {name: tuple(pair) for name, pair in manifest["moments"].items()}
        return cls(**tables, medians=manifest["medians"], moments=moments)

    def save(self, path: str) -> None:
        """Save the fitted state to the directory ``path``, replacing any previous state."""
        pieces.save(
            path,
            {name: getattr(self, name) for name in _TABLES},
            medians=self.medians,
            moments=self.moments,
        )

    def apply(self, master: DataFrame) -> DataFrame:
        """Impute, enrich, encode and scale visits that have a user and an attraction, each row independently.

        Unseen labels get no code. Unseen users and attractions, indicated by ``KNOWN_FLAGS``, default to the global
        mean rating for averages and 1 for counts. If fitted on empty data, codes and z-scores are null.
        """
        visits = drop_missing_keys(master)
        df = preprocessing.encode_categories(
            preprocessing.impute_missing(visits, self.medians), self.codes
        )
        df = join_lookup(
            df,
            self.user_figures,
            "user_id",
            keys_like=visits,
            repeating=REPEATED_COLUMN_GROUPS,
        )
        df = join_lookup(df, self.attraction_figures, "attraction_id", keys_like=visits)
        agg_cols = [
            *self.user_figures.columns[1:],
            *self.attraction_figures.columns[1:],
        ]
        mean_rating, _ = self.moments.get("rating", (None, None))
        imputed_cols = {
            name: coalesce(name, lit(mean_rating if name.endswith("avg_rating") else 1))
            for name in agg_cols
        }
        flag_cols = dict(
            zip(
                KNOWN_FLAGS,
                map(isnotnull, ("user_total_visits", "attraction_total_visits")),
            )
        )
        return preprocessing.standard_scale(
            df.withColumns(imputed_cols | flag_cols),
            ["rating", *agg_cols],
            self.moments,
        )

    def unseen_labels(self, master: DataFrame) -> DataFrame:
        """Return the labels in ``master`` that have no category code, by ``column_name``, with ``visits`` counts."""
        label_counts = preprocessing.count_labels(
            preprocessing.impute_missing(drop_missing_keys(master), self.medians)
        )
        return join_lookup(
            label_counts,
            self.codes.select("column_name", "label"),
            ["column_name", "label"],
            "left_anti",
        )


def preprocess(master: DataFrame) -> DataFrame:
    """Fit a preprocessor on staged master rows and apply it to the same rows."""
    return Preprocessor.fit(master).apply(master).drop(*KNOWN_FLAGS)
