"""Incremental exact deduplication of a corpus that arrives in batches.

The new texts of each batch are written to an immutable snapshot, bucketed by digest, with one binary
fuse filter per bucket. Later batches probe the filters with their digests and look up only the positives
in the buckets. Duplicates within a batch are grouped separately. Digests only identify candidates: two
texts are duplicates when their bytes are equal, ignoring ASCII whitespace.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    length,
    lit,
    octet_length,
    percentile_approx,
    pmod,
    replace,
    sequence,
    sha2,
    shiftright,
    struct,
    xxhash64,
)

from sightline.functions.arrow import to_numpy
from sightline.limits import HOT_KEY_ROWS, Limit
from sightline.llm.documents import (
    DOC_KEY_COLUMNS,
    choose_survivors,
    with_doc_key,
    keep_survivors,
    restore_null_ids,
)
from sightline.llm.fuse_filter import FuseFilter
from sightline.operators.joins import broadcast_if_small, join_lookup
from sightline.sources import files
from sightline.workspace import new_scratch_path, stage

BUCKET_BYTES = Limit("spark.sightline.snapshotBucketBytes", 256 << 20)

_WHITE_SPACE = " \t\n\v\f\r"
_ENTRY_OVERHEAD_BYTES = 128
_ENTRY_SCHEMA = "digest bigint, content string, first_id bigint, bucket int"
_FILTER_SCHEMA = "bucket int, seed int, segment_length int, slots binary"
_DEDUP_KEY_COLUMNS = ["digest", "content"]


@dataclass(frozen=True)
class Snapshot:
    """An immutable set of texts in ``folder``, partitioned into ``buckets`` by a digest of ``digest_bits`` bits."""

    spark: SparkSession
    folder: str
    buckets: int
    digest_bits: int

    @classmethod
    def seal(
        cls, batch: DataFrame, matches: DataFrame, folder: str, digest_bits: int = 64
    ) -> Self:
        """Write the batch's previously unseen texts to a new folder, based on its ``match_batch`` result."""
        spark = batch.sparkSession
        is_new = expr("doc_id = first_id AND NOT seen_before")
        num_bytes = (
            matches.filter(is_new)
            .agg(F.sum(col("n_bytes") + _ENTRY_OVERHEAD_BYTES))
            .first()[0]
            or 0
        )
        buckets = max(
            int(spark.conf.get("spark.sql.shuffle.partitions")),
            math.ceil(num_bytes / BUCKET_BYTES.of(spark)),
        )
        snapshot = cls(spark, folder, buckets, digest_bits)
        duplicates = stage(matches.filter(~is_new).select(*DOC_KEY_COLUMNS), "copies")
        new_docs = _with_digests(
            with_doc_key(batch).join(
                broadcast_if_small(duplicates), DOC_KEY_COLUMNS, "left_anti"
            ),
            digest_bits,
        )
        entries = new_docs.select(
            "digest", "content", col("doc_id").alias("first_id"), snapshot._bucket()
        )
        sorted_entries = entries.repartition("bucket").sortWithinPartitions(
            "bucket", "digest"
        )
        sorted_entries.write.parquet(
            f"{folder}/entries", partitionBy="bucket", compression="zstd"
        )
        digests = snapshot._entries().select("bucket", "digest").distinct()
        digests.groupBy("bucket").applyInArrow(
            _build_filter, _FILTER_SCHEMA
        ).write.parquet(f"{folder}/filters")
        files.write_json(
            spark,
            f"{folder}/snapshot.json",
            {"buckets": buckets, "digest_bits": digest_bits},
        )
        return snapshot

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Self:
        """Open an existing snapshot. A partially written snapshot is treated as missing."""
        metadata = files.read_json(spark, f"{folder}/snapshot.json")
        if metadata is None:
            raise FileNotFoundError(f"There is no sealed snapshot in {folder}.")
        return cls(spark, folder, **metadata)

    def screen(self, digests: DataFrame, max_digests: int) -> DataFrame:
        """Return the digests that pass their bucket's filter, given at most ``max_digests`` distinct digests.

        Digests are shuffled to the filters, so no executor has to hold every filter. If the batch is much
        larger than the snapshot, each filter is replicated across several tasks.
        """
        num_salts = max(
            1, math.ceil(max_digests / self.buckets / HOT_KEY_ROWS.of(self.spark))
        )
        salt = pmod(xxhash64("digest"), lit(num_salts)).cast("int")
        probes = digests.select("digest", self._bucket(), salt.alias("part")).groupBy(
            "bucket", "part"
        )
        filters = self.spark.read.schema(_FILTER_SCHEMA).parquet(
            f"{self.folder}/filters"
        )
        replicas = filters.withColumn(
            "part", explode(sequence(lit(0), lit(num_salts - 1)))
        )
        return probes.cogroup(replicas.groupBy("bucket", "part")).applyInArrow(
            _probe_filter, "digest bigint"
        )

    def look_up(self, digests: DataFrame) -> DataFrame:
        """Return the stored ``content`` and ``first_id`` for the staged digests, reading only their buckets."""
        bucket_ids = [
            row.bucket for row in digests.select(self._bucket()).distinct().collect()
        ]
        entries = (
            self._entries()
            .filter(f"bucket IN ({', '.join(map(str, bucket_ids)) or 'NULL'})")
            .drop("bucket")
        )
        return entries.join(broadcast_if_small(digests), "digest", "left_semi")

    def _entries(self) -> DataFrame:
        return self.spark.read.schema(_ENTRY_SCHEMA).parquet(f"{self.folder}/entries")

    def _bucket(self) -> Column:
        return pmod("digest", lit(self.buckets)).cast("int").alias("bucket")


def match_batch(
    batch: DataFrame, snapshots: Sequence[Snapshot] = (), digest_bits: int = 64
) -> DataFrame:
    """Return, for each row of a batch, whether its text was ``seen_before`` and the ``first_id`` with that text.

    ``first_id`` comes from a snapshot, or else is the smallest matching id in the batch; a null id is
    represented by the maximum value. A text that passes no filter and has a digest unique within the batch
    needs no byte comparison. The rest are aggregated by content before the shuffle, so each task shuffles a
    text once, however many duplicates it reads. Results are joined back on digest, and also on content when
    different texts in the batch collide.
    """
    if any(snapshot.digest_bits != digest_bits for snapshot in snapshots):
        raise ValueError(f"All snapshots must have digests of {digest_bits} bits.")
    doc_digests = stage(
        _with_digests(with_doc_key(batch), digest_bits).drop("content"), "digests"
    )
    counts = doc_digests.groupBy("digest").count()
    positives = [
        stage(snapshot.screen(counts, doc_digests.count()), "positives")
        for snapshot in snapshots
    ]
    candidates = stage(
        reduce(DataFrame.union, positives, counts.filter("count > 1").select("digest")),
        "nominated",
    )

    def fetch_texts(digests: DataFrame) -> DataFrame:
        text_hashes = stage(
            join_lookup(doc_digests, digests, "digest", "left_semi")
            .select("text_hash")
            .distinct(),
            "suspects",
        )
        candidate_docs = join_lookup(
            with_doc_key(batch),
            text_hashes,
            "text_hash",
            "left_semi",
            keys_like=doc_digests,
        )
        return _with_digests(candidate_docs, digest_bits)

    snapshot_entries = [
        snapshot.look_up(digests) for snapshot, digests in zip(snapshots, positives)
    ]
    first_seen = _compare_bytes(fetch_texts(candidates), snapshot_entries)
    by_digest = stage(
        first_seen.groupBy("digest").agg(
            count("*").alias("texts"), F.min("met").alias("met")
        ),
        "answers",
    )
    resolved = (
        join_lookup(doc_digests, by_digest, "digest")
        .filter("coalesce(texts, 1) = 1")
        .drop("texts")
    )
    if not (collisions := by_digest.filter("texts > 1")).isEmpty():
        colliding = stage(
            join_lookup(fetch_texts(collisions), collisions, "digest", "left_semi"),
            "colliding",
        )
        by_content = join_lookup(
            colliding,
            stage(_compare_bytes(colliding, snapshot_entries), "answers"),
            _DEDUP_KEY_COLUMNS,
        )
        resolved = resolved.unionByName(by_content.drop("content"))
    match_exprs = (
        "coalesce(met.stored_id, met.batch_id, doc_id) AS first_id",
        "met.stored_id IS NOT NULL AS seen_before",
    )
    return stage(
        resolved.selectExpr(
            *DOC_KEY_COLUMNS, "text_sha256", "n_chars", "n_bytes", *match_exprs
        ),
        "matches",
    )


def find_exact_duplicates(
    docs: DataFrame, batches: int = 2, digest_bits: int = 64
) -> DataFrame:
    """Return each row's ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of its normalised text.

    Each duplicate group keeps the text with the most code points, breaking ties by smallest id. Null, empty
    and blank texts form one group. Identical rows each count towards the group size and share one decision.
    The table is processed in ``batches`` id ranges, each matched against the snapshots of earlier ranges;
    neither ``batches`` nor ``digest_bits`` affects the result.
    """
    decisions = restore_null_ids(
        _build_dedup_decisions(docs, batches, digest_bits), "doc_id", "keep_id"
    )
    return decisions.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def drop_exact_duplicates(docs: DataFrame, batches: int = 2) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, with all columns. Identical rows are kept once."""
    return keep_survivors(docs, _build_dedup_decisions(docs, batches, 64))


def _build_dedup_decisions(
    docs: DataFrame, batches: int, digest_bits: int
) -> DataFrame:
    *earlier_batches, last_batch = _split_by_id_range(docs, batches)
    snapshots, matches = [], []
    for batch in earlier_batches:
        matches.append(match_batch(batch, snapshots, digest_bits))
        snapshots.append(
            Snapshot.seal(
                batch,
                matches[-1],
                new_scratch_path(docs.sparkSession, "snapshot"),
                digest_bits,
            )
        )
    all_matches = reduce(
        DataFrame.union, matches, match_batch(last_batch, snapshots, digest_bits)
    )
    return choose_survivors(
        all_matches, ["first_id", "text_sha256"], (-col("n_chars")).alias("shortness")
    )


def _split_by_id_range(docs: DataFrame, batches: int) -> list[DataFrame]:
    """Split the table into similarly sized id ranges that allow Parquet data skipping. Null ids go in the last."""
    doc_id = col("doc_id").cast("bigint")
    quantiles = [i / batches for i in range(batches)]
    bounds = sorted(
        set((docs.agg(percentile_approx(doc_id, quantiles)).first()[0] or [])[1:])
    )
    if not bounds:
        return [docs]
    inner_ranges = [(doc_id > low) & (doc_id <= high) for low, high in pairwise(bounds)]
    return [
        docs.filter(cond)
        for cond in (
            doc_id <= bounds[0],
            *inner_ranges,
            (doc_id > bounds[-1]) | doc_id.isNull(),
        )
    ]


def _with_digests(df: DataFrame, digest_bits: int) -> DataFrame:
    """Replace ``text`` with ``content`` (ASCII whitespace removed) and add digest and size columns."""
    content = reduce(
        lambda text, char: replace(text, lit(char)), _WHITE_SPACE, col("text")
    )
    return (
        df.withColumns({"content": content, "n_chars": length("text")})
        .drop("text")
        .withColumns(
            {
                "digest": shiftright(xxhash64("content"), 64 - digest_bits),
                "text_sha256": sha2("content", 256),
                "n_bytes": octet_length("content").cast("bigint"),
            }
        )
    )


def _compare_bytes(
    candidates: DataFrame, snapshot_entries: Sequence[DataFrame]
) -> DataFrame:
    """Return each distinct candidate text with a ``met`` struct of its lowest ``batch_id`` and any ``stored_id``."""
    occurrences = candidates.selectExpr(
        *_DEDUP_KEY_COLUMNS, "doc_id AS batch_id", "bigint(NULL) AS stored_id"
    )
    for entries in snapshot_entries:
        occurrences = occurrences.union(
            entries.selectExpr(*_DEDUP_KEY_COLUMNS, "bigint(NULL)", "first_id")
        )
    min_ids = struct(*(F.min(name).alias(name) for name in ("batch_id", "stored_id")))
    return (
        occurrences.groupBy(*_DEDUP_KEY_COLUMNS)
        .agg(min_ids.alias("met"))
        .filter("met.batch_id IS NOT NULL")
    )


def _build_filter(digests: pa.Table) -> pa.Table:
    fuse_filter = FuseFilter.build(to_numpy(digests["digest"]))
    return pa.table(
        {
            "bucket": digests["bucket"][:1],
            "seed": pa.array([fuse_filter.seed], pa.int32()),
            "segment_length": pa.array([fuse_filter.segment_length], pa.int32()),
            "slots": [fuse_filter.slots.tobytes()],
        }
    )


def _probe_filter(asked: pa.Table, filters: pa.Table) -> pa.Table:
    is_positive = np.zeros(asked.num_rows, bool)
    for row in filters.to_pylist():
        fuse_filter = FuseFilter(
            row["seed"], row["segment_length"], np.frombuffer(row["slots"], np.uint8)
        )
        is_positive |= fuse_filter.may_contain(to_numpy(asked["digest"]))
    return asked.select(["digest"]).filter(pa.array(is_positive))
