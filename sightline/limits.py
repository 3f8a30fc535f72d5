"""Size thresholds at which operators switch from a direct to a partitioned execution strategy.

Each limit is a Spark session config. Limits affect only the query plan, never the output rows.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from sightline.functions.columns import quote_column_name


@dataclass(frozen=True)
class Limit:
    """A Spark session config key and its default value."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))


BROADCAST_BYTES = Limit("spark.sightline.broadcastBytes", 64 << 20)
MODEL_BYTES = Limit("spark.sightline.modelBytes", 256 << 20)
SINGLE_TASK_BYTES = Limit("spark.sightline.singleTaskBytes", 1 << 20)
HOT_KEY_ROWS = Limit("spark.sightline.hotKeyRows", 500_000)
BLOCK_ROWS = Limit("spark.sightline.blockRows", 200_000)
STORED_FILE_ROWS = Limit("spark.sightline.storedFileRows", 2_000_000)

# Skip measuring the decoded size if the on-disk size times this factor is within the broadcast limit.
_DECODING_MARGIN = 100


def estimated_bytes(df: DataFrame) -> int:
    """Return Catalyst's size estimate: the file size for a stored table, or an overestimate after a join."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_within_limit(df: DataFrame, limit: Limit) -> bool:
    """Return whether the DataFrame's estimated size is within the given byte limit."""
    return estimated_bytes(df) <= limit.of(df.sparkSession)


def can_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame's decoded size is within the broadcast limit.

    Parquet data can be many times larger in memory, so the decoded size is measured when the estimate nears the limit.
    """
    max_bytes = BROADCAST_BYTES.of(df.sparkSession)
    estimated_size = estimated_bytes(df)
    return estimated_size * _DECODING_MARGIN <= max_bytes or (
        estimated_size <= max_bytes and decoded_bytes(df) <= max_bytes
    )


def decoded_bytes(df: DataFrame) -> int:
    """Estimate the DataFrame's in-memory size in bytes with a single scan."""
    size_exprs = (
        _cell_bytes_expr(quote_column_name(field.name), field.dataType)
        for field in df.schema
    )
    return df.selectExpr(f"sum(8L + {' + '.join(size_exprs)})").first()[0] or 0


def _cell_bytes_expr(column: str, data_type: DataType) -> str:
    match data_type:
        case StringType() | BinaryType():
            payload_size_expr = f"octet_length({column})"
        case ArrayType(elementType=NumericType()):
            payload_size_expr = f"8L * array_size({column})"
        case ArrayType() | MapType() | StructType():
            payload_size_expr = f"octet_length(string({column}))"
        case _:
            payload_size_expr = "0"
    return f"8 + coalesce({payload_size_expr}, 0)"
