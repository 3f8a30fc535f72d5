"""Define a fixed model feature order and encode rows as feature vectors in that order."""

from collections.abc import Collection
from dataclasses import dataclass, replace
from typing import Self

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    explode,
    lit,
    posexplode,
    unwrap_udt,
)
from pyspark.sql.types import DateType, StringType

from sightline.functions.columns import (
    columns_of_type,
    numeric_columns,
    quote_column_name,
)
from sightline.operators.features import RATING_FEATURE_COLUMNS
from sightline.operators.joins import join_lookup
from sightline.operators.ordering import with_row_number
from sightline.workspace import stage

# The rating is the target; the other columns are lineage metadata.
NON_FEATURE_COLUMNS = ("rating", "source_row", "sheet_row", "split", "fold")

# Name columns are too high-cardinality to encode and are redundant with their ids.
NAME_SUFFIX = "_name"


@dataclass(frozen=True)
class FeatureSpace:
    """Feature layout: numeric columns, then one-hot encoded categorical columns with the first level dropped.

    ``indicators`` maps each categorical column to its indicator count, in feature order. ``levels`` holds
    each indicator's ``column_name``, ``level`` and ``slot`` within its column; it stays a DataFrame
    because free text has unbounded cardinality.
    """

    numeric: tuple[str, ...]
    indicators: dict[str, int]
    levels: DataFrame

    @classmethod
    def fit(cls, master: DataFrame, exclude: Collection[str] = ()) -> Self:
        """Fit the feature space on master rows, placing the four rating features after the numeric columns.

        Dates are treated as categorical strings. Levels are sorted by code point.
        """
        excluded = {
            *NON_FEATURE_COLUMNS,
            *exclude,
            *(name for name in master.columns if name.endswith(NAME_SUFFIX)),
        }
        numeric = dict.fromkeys([*numeric_columns(master), *RATING_FEATURE_COLUMNS])
        categorical = columns_of_type(master, StringType, DateType, exclude=excluded)
        level_map = create_map(
            *(
                expr
                for name in categorical
                for expr in (lit(name), col(quote_column_name(name)).cast("string"))
            )
        )
        unpivoted = master.select(
            explode(level_map.cast("map<string,string>")).alias("column_name", "level")
        )
        numbered = with_row_number(
            stage(unpivoted.na.drop().distinct(), "levels"),
            "level_no",
            ["level"],
            ["column_name"],
        )
        slots = numbered.filter("level_no > 0").selectExpr(
            "column_name", "level", "CAST(level_no - 1 AS int) AS slot"
        )
        levels = stage(slots, "indicators")
        indicator_counts = dict(levels.groupBy("column_name").count().collect())
        numeric_features = tuple(name for name in numeric if name not in excluded)
        return cls(
            numeric_features,
            {name: indicator_counts.get(name, 0) for name in categorical},
            levels,
        )

    @property
    def width(self) -> int:
        return len(self.numeric) + sum(self.indicators.values())

    @property
    def offsets(self) -> dict[str, int]:
        """The vector position of each categorical column's first indicator."""
        offsets, position = {}, len(self.numeric)
        for name, size in self.indicators.items():
            offsets[name] = position
            position += size
        return offsets

    def without(self, column: str) -> Self:
        """Return a copy of the feature space without ``column``, to prevent label leakage."""
        return replace(
            self,
            numeric=tuple(name for name in self.numeric if name != column),
            indicators={
                name: size for name, size in self.indicators.items() if name != column
            },
        )

    def features(self) -> DataFrame:
        """Return one row per feature with its ``position``, name, source column and level."""
        numeric_names = self.levels.sparkSession.range(1).select(
            posexplode(lit(list(self.numeric)))
        )
        feature_metadata = numeric_names.selectExpr(
            "pos AS position",
            "col AS feature",
            "col AS column_name",
            "string(NULL) AS level",
        )
        for name, offset in self.offsets.items():
            feature_metadata = feature_metadata.union(
                self._levels_of(name).selectExpr(
                    f"slot + {offset}",
                    "concat(column_name, '_', level)",
                    "column_name",
                    "level",
                )
            )
        return feature_metadata

    def encode(self, df: DataFrame) -> DataFrame:
        """Add the sparse ``features`` vector and the ``<name>_position`` of each categorical column's active indicator.

        New data never extends the feature space: extra columns are ignored, and missing columns, nulls
        and unseen levels are all encoded as 0.
        """
        original_columns = df.columns
        source_exprs = {
            name: quote_column_name(name) if name in original_columns else "NULL"
            for name in (*self.numeric, *self.indicators)
        }
        numeric_inputs = {
            f"_number_{index}": name for index, name in enumerate(self.numeric)
        }
        numeric_exprs = (
            f"coalesce(nanvl(double({source_exprs[name]}), 0D), 0D) AS {alias}"
            for alias, name in numeric_inputs.items()
        )
        encoded = df.selectExpr("*", *numeric_exprs)
        slot_columns = []
        for index, (name, offset) in enumerate(self.offsets.items()):
            size, slot_col = self.indicators[name], f"_slot_{index}"
            lookup = self._levels_of(name).selectExpr(
                "level AS _level", f"slot AS {slot_col}"
            )
            encoded = join_lookup(
                encoded.selectExpr("*", f"string({source_exprs[name]}) AS _level"),
                lookup,
                "_level",
            )
            encoded = encoded.drop("_level").withColumn(
                f"{name}_position", col(slot_col) + offset
            )
            if size:
                # OneHotEncoder drops the last category, so assign it to rows that have no indicator.
                metadata = {"ml_attr": {"type": "nominal", "num_vals": size + 1}}
                encoded = encoded.withColumn(
                    slot_col, coalesce(slot_col, lit(size))
                ).withMetadata(slot_col, metadata)
                slot_columns.append(slot_col)
        vector_columns = [f"{slot_col}_vector" for slot_col in slot_columns]
        if slot_columns:
            encoded = (
                OneHotEncoder(inputCols=slot_columns, outputCols=vector_columns)
                .fit(encoded)
                .transform(encoded)
            )
        assembled = VectorAssembler(
            inputCols=[*numeric_inputs, *vector_columns], outputCol="features"
        ).transform(encoded)
        added_columns = [*(f"{name}_position" for name in self.indicators), "features"]
        return assembled.selectExpr(
            *map(quote_column_name, [*original_columns, *added_columns])
        )

    def nonzero_entries(self, encoded: DataFrame, key: str) -> DataFrame:
        """Explode feature vectors into one row per nonzero entry, with its ``position``, name and ``value``."""
        vectors = encoded.select(key, unwrap_udt("features").alias("vector"))
        exploded = vectors.select(
            key, "vector.indices", posexplode("vector.values").alias("place", "value")
        )
        entries = exploded.filter("value <> 0").selectExpr(
            key, "coalesce(indices[place], place) AS position", "value"
        )
        return join_lookup(entries, self.features(), "position").select(
            key, "position", "feature", "value"
        )

    def _levels_of(self, column: str) -> DataFrame:
        return self.levels.filter(col("column_name") == column)
