"""Round-trip-safe CSV reading and writing, with headers and full-scan type inference."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    lit,
    posexplode,
    regexp_replace,
    struct,
    when,
)

from sightline.functions.columns import quote_column_name, select_and_cast, text_columns
from sightline.functions.text import DECIMAL_PATTERN, INTEGER_PATTERN, marker_to_null

# Multiline CSV files are not splittable, so cap their size to preserve read parallelism.
ROWS_PER_FILE = 500_000

# Session config key for the output compression codec; 'none' writes plain text.
COMPRESSION_SETTING = "spark.sightline.csvCompression"

SPARK_TYPES = {"integer": "bigint", "float": "double", "text": "string"}

_CSV_OPTIONS = {"header": True, "escape": '"', "charToEscapeQuoteEscaping": '"'}


def write_csv(df: DataFrame, folder: str, name: str) -> str:
    """Write CSV files to ``folder/name``, overwriting existing output, and return the path.

    Files are gzipped by default. This doesn't reduce read parallelism, since multiline CSV is not splittable anyway.
    """
    path = f"{folder}/{name}"
    codec = df.sparkSession.conf.get(COMPRESSION_SETTING, "gzip")
    writer = df.write.mode("overwrite").options(
        **_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE, compression=codec
    )
    writer.csv(
        path,
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    return path


def read_csv_as_strings(spark: SparkSession, path: str) -> DataFrame:
    """Read all CSV columns as strings, converting missing-value markers to null."""
    # Line ending auto-detection would rewrite carriage returns inside quoted values. Split on LF instead and,
    # if the header ends in CRLF, strip the trailing CR from the last column.
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, mode="FAILFAST", enforceSchema=False
    )
    raw_df = reader.csv(path, lineSep="\n")
    if (last_column := raw_df.columns[-1]).endswith("\r"):
        stripped_column = regexp_replace(
            quote_column_name(last_column), r"\r\z", ""
        ).alias(last_column[:-1])
        raw_df = raw_df.select(
            *map(quote_column_name, raw_df.columns[:-1]), stripped_column
        )
    return markers_to_nulls(raw_df)


def read_csv(
    spark: SparkSession, path: str, declared_types: Mapping[str, str] | None = None
) -> DataFrame:
    """Read CSV into a typed DataFrame, inferring types for columns not in ``declared_types``."""
    raw_df = read_csv_as_strings(spark, path)
    column_types = resolve_column_types(raw_df, declared_types or {})
    return select_and_cast(
        raw_df, {name: column_types[name] for name in raw_df.columns}
    )


def resolve_column_types(
    df: DataFrame, declared_types: Mapping[str, str]
) -> dict[str, str]:
    """Map each string column to its declared Spark type, falling back to the inferred type."""
    undeclared = [
        quote_column_name(name) for name in df.columns if name not in declared_types
    ]
    inferred = (
        infer_column_types(df.select(*undeclared)).collect() if undeclared else []
    )
    return {
        **declared_types,
        **{row.column_name: SPARK_TYPES[row.inferred_type] for row in inferred},
    }


def markers_to_nulls(df: DataFrame) -> DataFrame:
    """Replace missing-value markers in string columns with null, as a CSV round trip would."""
    return df.withColumns({name: marker_to_null(name) for name in text_columns(df)})


def infer_column_types(df: DataFrame) -> DataFrame:
    """Infer 'integer', 'float' or 'text' for each string column in a single pass over all rows.

    Integer columns that contain nulls are inferred as 'float', as are all-null columns.
    """
    integer_rank, float_rank, text_rank = range(3)
    summaries = []
    for name in df.columns:
        value = col(quote_column_name(name))
        narrowest_type = (
            when(value.rlike(INTEGER_PATTERN), integer_rank)
            .when(value.isNull() | value.rlike(DECIMAL_PATTERN), float_rank)
            .otherwise(text_rank)
        )
        widest_type = coalesce(F.max(narrowest_type), lit(integer_rank))
        summaries.append(
            struct(
                lit(name).alias("name"),
                widest_type.alias("kind"),
                count_if(value.isNull()).alias("missing"),
            )
        )
    summary_df = df.agg(array(*summaries).alias("columns")).select(
        posexplode("columns")
    )
    return summary_df.select(
        col("col.name").alias("column_name"),
        col("pos").alias("position"),
        lit(list(SPARK_TYPES))[col("col.kind")].alias("inferred_type"),
        "col.missing",
    )
