"""Distributed scoring with a broadcast or sharded model, where every row needs the entire model."""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from typing import Any

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, lit, pmod, sequence
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sightline.functions.hashing import bucket
from sightline.limits import BLOCK_ROWS, MODEL_BYTES
from sightline.workspace import stage

SHARD = "_shard"

Kernel = Callable[[pa.RecordBatch, Any], Iterable[pa.RecordBatch]]


class ShardedModel:
    """A model table, such as forest nodes or attraction factors, partitioned into shards of bounded size.

    A model within the size limit has one shard, which is broadcast once so rows are scored without a
    shuffle. A larger model is never collected to the driver: each shard is cogrouped with each block
    of rows, and the caller merges the per-shard partial results for each row.

    ``unit_id`` identifies the model units that must not be split across shards, and ``num_units`` is
    their count. ``prepare_fn`` converts a shard's rows into the arrays the kernel uses.
    """

    def __init__(
        self,
        model_df: DataFrame,
        unit_id: Column,
        num_units: int,
        size_bytes: int,
        prepare_fn: Callable[[pa.Table], Any],
    ):
        self._table = model_df
        self._prepare = prepare_fn
        self.shards = max(
            1,
            min(
                num_units, math.ceil(size_bytes / MODEL_BYTES.of(model_df.sparkSession))
            ),
        )
        self.shard = pmod(unit_id, lit(self.shards)).cast("int")

    def route(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per shard for ``score``. With a single shard, return ``df`` unchanged."""
        return (
            df
            if self.shards == 1
            else df.withColumn(SHARD, _explode_range(self.shards))
        )

    def score(
        self, routed_df: DataFrame, key: str, kernel: Kernel, schema: StructType
    ) -> DataFrame:
        """Apply the kernel to each batch of rows and its model shard. ``key`` is the column that identifies a row."""
        if self.shards == 1:
            broadcast_model = self._broadcast

            def score_batches(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                return (
                    result
                    for batch in batches
                    for result in kernel(batch, broadcast_model.value)
                )

            return routed_df.mapInArrow(score_batches, schema)

        prepare_fn = self._prepare
        empty_result = to_arrow_schema(schema).empty_table()

        def score_block(block: pa.Table, shard: pa.Table) -> pa.Table:
            model = prepare_fn(shard.drop_columns([SHARD, "_block"]))
            batches = block.drop_columns([SHARD, "_block"]).to_batches(
                max_chunksize=10_000
            )
            results = [
                result
                for batch in batches
                if batch.num_rows
                for result in kernel(batch, model)
            ]
            return pa.Table.from_batches(results) if results else empty_result

        staged_df = stage(routed_df, "routed_rows")
        num_blocks = max(
            1,
            math.ceil(
                staged_df.count() / self.shards / BLOCK_ROWS.of(staged_df.sparkSession)
            ),
        )
        row_groups = staged_df.withColumn("_block", bucket(key, num_blocks)).groupBy(
            SHARD, "_block"
        )
        model_groups = self._table.withColumns(
            {SHARD: self.shard, "_block": _explode_range(num_blocks)}
        ).groupBy(SHARD, "_block")
        return row_groups.cogroup(model_groups).applyInArrow(score_block, schema)

    @cached_property
    def _broadcast(self) -> Broadcast:
        return self._table.sparkSession.sparkContext.broadcast(
            self._prepare(self._table.toArrow())
        )


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0), lit(count - 1)))
