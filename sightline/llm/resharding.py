"""Sharded corpus storage that changes the shard count or sizes with minimal data movement.

Documents are hashed into blocks, blocks are grouped into files, and files into shards. A manifest with one
row per block records the layout. It has at most ``MAX_BLOCKS`` rows, so transfers are planned from the
manifest alone: a minimum-cost flow from the old shard sizes to the new capacities, rounded to whole blocks.
Spark then rewrites only the files that lose a block.

Each change writes a new generation alongside the old ones and commits with a final, small metadata write. Files are
never modified or deleted, so readers of an earlier generation are unaffected and a failed change is safe to retry.
"""

import math
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    octet_length,
    pmod,
    row_number,
    struct,
)
from pyspark.sql.types import StructType

from sightline.llm.documents import DOC_KEY_COLUMNS, with_doc_key
from sightline.llm.min_cost_flow import solve_min_cost_flow
from sightline.operators.joins import broadcast_if_small, join_lookup
from sightline.sources import files
from sightline.workspace import stage

# A document's size is the UTF-8 byte length of its text plus this framing overhead.
ROW_OVERHEAD_BYTES = 16
MAX_BLOCKS = 1 << 20

_MIN_FILES_PER_SHARD = 4
# Duplicate texts share a block as long as they fit in one file and take up at most this fraction of a shard.
_GROUP_SHARE = 0.25
_HEAVY_BLOCK_FACTOR = 8


@dataclass(frozen=True, eq=False)
class ShardedCorpus:
    """One corpus generation. ``manifest`` holds the ``shard``, ``file``, ``rows`` and ``bytes`` of each ``block``."""

    spark: SparkSession
    folder: str
    generation: int
    shards: int
    schema: StructType
    manifest: pd.DataFrame

    @classmethod
    def create(
        cls,
        docs: DataFrame,
        folder: str,
        n_shards: int,
        blocks_per_shard: int = 1024,
        file_bytes: int = 256 << 20,
    ) -> Self:
        """Write documents with all their columns, sharded by text hash. A null text counts as zero bytes.

        There is at least one file, and one write task, per ``file_bytes``. A shard gets more than
        ``blocks_per_shard`` blocks if it needs more files than that. Duplicate texts share a block, so they stay
        colocated across reshards. A group larger than a file or a quarter of a shard is hashed by id instead.
        """
        spark = docs.sparkSession
        if not 0 < n_shards <= MAX_BLOCKS:
            raise ValueError(f"There must be 1 to {MAX_BLOCKS} shards.")
        if files.list_names(spark, f"{folder}/generations"):
            raise FileExistsError(f"There already is a sharded corpus in {folder}.")
        size = octet_length("text").cast("bigint") + ROW_OVERHEAD_BYTES
        rows = (
            with_doc_key(docs, struct("*").alias("document"))
            .withColumn("size", size)
            .drop("text")
        )
        sizes = stage(rows.drop("document"), "sizes")
        shard_bytes = (sizes.agg(F.sum("size")).first()[0] or 0) / n_shards
        files_per_shard = max(_MIN_FILES_PER_SHARD, math.ceil(shard_bytes / file_bytes))
        blocks_per_shard = min(
            max(blocks_per_shard, files_per_shard), MAX_BLOCKS // n_shards
        )
        oversized = _find_oversized_groups(
            sizes, min(file_bytes, _GROUP_SHARE * shard_bytes)
        )
        sizes, rows = (
            _with_block(df, oversized, n_shards * blocks_per_shard)
            for df in (sizes, rows)
        )

        block_stats = sizes.groupBy("block").agg(
            count("*").alias("rows"), F.sum("size").alias("bytes")
        )
        manifest = block_stats.toArrow().sort_by("block").to_pandas()
        manifest["shard"] = manifest["block"] // blocks_per_shard
        part = _new_part_name()
        manifest["file"] = _file_names(
            part,
            manifest["shard"],
            manifest["block"] * files_per_shard // blocks_per_shard,
        )

        n_tasks = max(
            int(spark.conf.get("spark.sql.shuffle.partitions")),
            math.ceil(n_shards * shard_bytes / file_bytes),
        )
        shuffled = rows.join(
            _build_block_lookup(spark, manifest, "block", "file"), "block"
        ).repartition(n_tasks, "file")
        position = (
            row_number().over(
                Window.partitionBy("file", "block").orderBy(*reversed(DOC_KEY_COLUMNS))
            )
            - 1
        )
        numbered = shuffled.select(
            "file", "block", position.alias("position"), "size", "document"
        )
        return cls(
            spark, folder, 0, n_shards, numbered.drop("file").schema, manifest
        )._commit(part, numbered)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Self:
        """Open the latest committed generation."""
        for name in reversed(files.list_names(spark, f"{folder}/generations")):
            if metadata := files.read_json(spark, f"{folder}/generations/{name}"):
                manifest = (
                    spark.read.parquet(f"{folder}/{metadata['part']}/manifest")
                    .toArrow()
                    .sort_by("block")
                )
                schema = StructType.fromJson(metadata["schema"])
                return cls(
                    spark,
                    folder,
                    metadata["generation"],
                    metadata["shards"],
                    schema,
                    manifest.to_pandas(),
                )
        raise FileNotFoundError(f"There is no sharded corpus in {folder}.")

    def reshard(
        self,
        capacities: int | Sequence[int],
        cost: Callable[[int, int], int] | None = None,
    ) -> Self:
        """Write the next generation, given either a number of equal-sized shards or each shard's capacity in bytes.

        Shard ids are stable, so data that stays in its shard costs nothing. Moving a byte costs 1, or
        ``cost(old, new)`` for non-uniform transfer costs. A shard may exceed its capacity by less than one block.
        The affected files are split without a shuffle.
        """
        if isinstance(capacities, int):
            total_bytes = int(self.manifest["bytes"].sum())
            capacities = [
                (total_bytes + shard) // capacities for shard in range(capacities)
            ]
        old, part = self.manifest, _new_part_name()
        new = old.assign(
            shard=plan_transfers(
                old["shard"].to_numpy(), old["bytes"].to_numpy(), capacities, cost
            )
        )
        affected = old["file"].isin(old["file"][old["shard"] != new["shard"]])
        new["file"] = _file_names(
            part, new["shard"], old.groupby("file").ngroup()
        ).where(affected, old["file"])
        rewritten = self._scan(old["file"][affected]).join(
            _build_block_lookup(self.spark, new, "block", "file"), "block"
        )
        next_generation = replace(
            self, generation=self.generation + 1, shards=len(capacities), manifest=new
        )
        return next_generation._commit(part, rewritten)

    def read(self, shard: int | None = None) -> DataFrame:
        """Read one or all shards as ``shard``, ``slot`` (contiguous from 0 per shard), ``size`` and ``document``."""
        selected = (
            self.manifest
            if shard is None
            else self.manifest[self.manifest["shard"] == shard]
        )
        blocks = selected.assign(
            first_slot=selected.groupby("shard")["rows"].cumsum() - selected["rows"]
        )
        block_lookup = _build_block_lookup(
            self.spark, blocks, "block", "shard", "first_slot"
        )
        joined = self._scan(blocks["file"]).join(block_lookup, "block")
        return joined.selectExpr(
            "int(shard) AS shard", "first_slot + position AS slot", "size", "document"
        )

    def _scan(self, file_names: pd.Series) -> DataFrame:
        paths = [
            f"{self.folder}/{name.split('-')[0]}/data/file={name}"
            for name in file_names.unique()
        ]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _commit(self, part: str, new_rows: DataFrame) -> Self:
        new_rows.write.parquet(
            f"{self.folder}/{part}/data", partitionBy="file", compression="zstd"
        )
        _manifest_to_df(self.spark, self.manifest).coalesce(1).write.parquet(
            f"{self.folder}/{part}/manifest"
        )
        metadata = {
            "generation": self.generation,
            "part": part,
            "shards": self.shards,
            "schema": self.schema.jsonValue(),
        }
        files.write_json(
            self.spark,
            f"{self.folder}/generations/{self.generation:08d}.json",
            metadata,
        )
        return self


def plan_transfers(
    shards: np.ndarray,
    sizes: np.ndarray,
    capacities: Sequence[int],
    cost: Callable[[int, int], int] | None = None,
) -> np.ndarray:
    """Return the target shard of each block, given its current shard and size.

    The flow sets a byte quota for each pair of shards. Blocks fill those quotas in storage order, so few files
    are split; large blocks are assigned first, while they still fit. A block that fits no quota goes to the
    shard with the most free capacity.
    """
    supplies = np.zeros(shards.max(initial=-1) + 1, np.int64)
    free_bytes = np.array(capacities, np.int64)
    np.add.at(supplies, shards, sizes)
    costs = 1 - np.eye(len(supplies), len(free_bytes), dtype=np.int64)
    if cost:
        costs[costs > 0] = [cost(old, new) for old, new in np.argwhere(costs).tolist()]
    quotas = solve_min_cost_flow(supplies, free_bytes, costs)
    candidates = [
        sorted(np.flatnonzero(quota), key=cost_row.__getitem__)
        for quota, cost_row in zip(quotas, costs)
    ]
    is_large = sizes * len(sizes) > _HEAVY_BLOCK_FACTOR * sizes.sum()
    targets = np.full(len(sizes), -1)
    for block in np.argsort(-sizes * is_large, kind="stable"):
        old, size = shards[block], sizes[block]
        targets[block] = new = next(
            (new for new in candidates[old] if quotas[old, new] >= size), -1
        )
        if new >= 0:
            quotas[old, new] -= size
            free_bytes[new] -= size
    for block in sorted(np.flatnonzero(targets < 0), key=lambda block: -sizes[block]):
        targets[block] = free_bytes.argmax()
        free_bytes[targets[block]] -= sizes[block]
    return targets


def _find_oversized_groups(sizes: DataFrame, max_bytes: float) -> DataFrame:
    groups = sizes.groupBy("text_hash").agg(F.sum("size").alias("group_bytes"))
    return stage(groups.where(col("group_bytes") > max_bytes), "oversized_groups")


def _with_block(df: DataFrame, oversized: DataFrame, n_blocks: int) -> DataFrame:
    key = expr("if(group_bytes IS NULL, text_hash, xxhash64(doc_id))")
    return (
        join_lookup(df, oversized, "text_hash")
        .withColumn("block", pmod(key, lit(n_blocks)))
        .drop("group_bytes")
    )


def _new_part_name() -> str:
    """Return a unique subfolder name for one generation's data and manifest."""
    return f"part_{uuid.uuid4().hex[:16]}"


def _file_names(part: str, shards: pd.Series, file_ids: pd.Series) -> pd.Series:
    return f"{part}-" + shards.astype("string") + "-" + file_ids.astype("string")


def _manifest_to_df(spark: SparkSession, manifest: pd.DataFrame) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pandas(manifest, preserve_index=False))


def _build_block_lookup(
    spark: SparkSession, manifest: pd.DataFrame, *columns: str
) -> DataFrame:
    """Build a lookup table of manifest columns to join to the documents on ``block``."""
    return broadcast_if_small(
        stage(_manifest_to_df(spark, manifest[list(columns)]), "blocks")
    )
