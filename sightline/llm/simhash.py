"""SimHash near-duplicate detection using exact, tiled comparison of fingerprints.

A tile holds distinct fingerprints with the same popcount. Two tiles are compared all-pairs by Hamming
distance (XOR and bit count). Tile pairs whose popcounts differ by more than the radius are pruned, since
none of their fingerprint pairs can match.

Pruning only skips about half of all pairs, so the cost would still be quadratic. Fingerprints are therefore
bucketed (the ``cell`` column) before tiling. Their bits are split into bands, and two fingerprints within the
radius differ in at most ``radius`` bands. Bucketing on every combination of all but ``radius`` bands guarantees
that they share a bucket, so no match is missed (Manku, Jain and Das Sarma, "Detecting Near-Duplicates for Web
Crawling", 2007). A larger corpus uses more bands, giving longer keys that keep the bucket size constant.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    pmod,
    xxhash64,
)

from sightline.llm.batches import TextBatch, map_texts
from sightline.llm.components import connected_components, spanning_links
from sightline.llm.documents import (
    choose_survivors,
    with_doc_key,
    keep_survivors,
    restore_null_ids,
)
from sightline.operators.joins import join_lookup
from sightline.workspace import stage

_SHINGLE_BATCH_SIZE = 1 << 16
# Maximum bucket keys per fingerprint. Past this limit, buckets are split into more tiles instead.
_MAX_KEYS = 64


@dataclass(frozen=True)
class SimHashSettings:
    """``radius`` is the maximum Hamming distance for a match. Bucket and tile sizes only affect performance."""

    shingle_words: int = 3
    radius: int = 3
    seed: int = 42
    cell_rows: int = 16_384
    tile_rows: int = 1024

    def __post_init__(self) -> None:
        if (
            not 0 <= self.radius < 64
            or min(self.shingle_words, self.cell_rows, self.tile_rows) < 1
        ):
            raise ValueError(
                "The radius must be from 0 to 63, and all sizes must be positive."
            )


def find_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return ``doc_id``, the 64-bit ``fingerprint``, ``component_id`` and ``component_size`` for each row.

    Matches form connected components, each identified by its smallest ``doc_id``. Text is split on ASCII
    whitespace, and only A to Z are lowercased. A text shorter than a shingle becomes a single shingle. Null or
    blank texts have fingerprint zero and are matched like any other. Duplicate rows are counted separately.
    """
    decisions = restore_null_ids(
        _build_dedup_decisions(docs, settings), "doc_id", "keep_id"
    )
    return decisions.selectExpr(
        "doc_id",
        "fingerprint",
        "keep_id AS component_id",
        "group_size AS component_size",
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep the row with the smallest id in each component, with all columns. Duplicate rows are kept once."""
    return keep_survivors(docs, _build_dedup_decisions(docs, settings))


def link_fingerprints(
    fingerprints: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return ``fingerprint`` edges that give the same connected components as all pairs within the radius.

    Fingerprints are deduplicated before comparison. Skewed buckets are split into more tiles, which are
    distributed across tasks, and each task reduces its edges to one per fingerprint.
    """
    distinct = stage(
        fingerprints.select("fingerprint").distinct(), "distinct_fingerprints"
    )
    buckets = _fingerprint_buckets(
        settings.radius, max(1, math.ceil(distinct.count() / settings.cell_rows))
    )
    bucketed = distinct.select(
        "fingerprint",
        explode(buckets).alias("cell"),
        bit_count("fingerprint").alias("ones"),
    )
    tile_counts = bucketed.groupBy("cell", "ones").agg(
        ceil(count("*") / settings.tile_rows).alias("tiles")
    )
    skewed_buckets = stage(tile_counts.filter("tiles > 1"), "crowded_cells")

    with_tile_counts = join_lookup(bucketed, skewed_buckets, ["cell", "ones"])
    salted = with_tile_counts.withColumn(
        "tile", expr("pmod(xxhash64(fingerprint), coalesce(tiles, 1))")
    )
    tiles = salted.groupBy("cell", "ones", "tile").agg(
        collect_list("fingerprint").alias("members")
    )
    probes = tiles.selectExpr(
        "members AS visitors",
        "cell",
        "ones AS own_ones",
        "tile AS own_tile",
        f"explode(sequence(ones, ones + {settings.radius})) AS ones",
    )
    replicated_probes = join_lookup(
        probes, skewed_buckets, ["cell", "ones"]
    ).withColumn(
        "tile",
        expr(
            "explode(sequence(if(ones = own_ones, own_tile, 0), coalesce(tiles, 1) - 1))"
        ),
    )
    tile_pairs = replicated_probes.join(
        tiles.hint("merge"), ["cell", "ones", "tile"]
    ).select("visitors", "members")
    return tile_pairs.mapInArrow(
        partial(_compare_tiles, radius=settings.radius), "one bigint, other bigint"
    )


def build_bucket_masks(radius: int, num_buckets: int) -> list[int]:
    """Return bitmasks such that any two fingerprints within the radius are equal under at least one mask.

    Uses the fewest bands that give each mask enough bits to distinguish ``num_buckets`` buckets.
    """
    for num_bands in range(radius + 1, 65):
        bands = [
            (1 << high) - (1 << low)
            for low, high in pairwise(64 * i // num_bands for i in range(num_bands + 1))
        ]
        masks = list(map(sum, combinations(bands, num_bands - radius)))
        if (
            1 << min(map(int.bit_count, masks)) >= num_buckets
            or math.comb(num_bands + 1, radius) > _MAX_KEYS
        ):
            break
    return masks


def _build_dedup_decisions(docs: DataFrame, settings: SimHashSettings) -> DataFrame:
    kernel = partial(
        _fingerprints, shingle_words=settings.shingle_words, seed=settings.seed
    )
    fingerprints = stage(
        map_texts(with_doc_key(docs), kernel, "fingerprint bigint"), "fingerprints"
    )
    roots = connected_components(
        link_fingerprints(fingerprints, settings)
    ).withColumnRenamed("node", "fingerprint")
    members = join_lookup(fingerprints, roots, "fingerprint").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    return choose_survivors(stage(members, "components"), ["root"])


def _fingerprint_buckets(radius: int, buckets_per_key: int) -> Column:
    """Return an array column of a fingerprint's bucket ids, one per key."""
    masks = (
        np.array(build_bucket_masks(radius, buckets_per_key), np.uint64)
        .view(np.int64)
        .tolist()
    )
    keys = (xxhash64(col("fingerprint").bitwiseAND(mask)) for mask in masks)
    return array(
        *(
            pmod(key, lit(buckets_per_key)) * len(masks) + i
            for i, key in enumerate(keys)
        )
    )


def _fingerprints(batch: TextBatch, shingle_words: int, seed: int) -> list[np.ndarray]:
    """Compute each text's SimHash: the bits set in over half of its XXH64 shingle hashes, including duplicates."""
    bit_votes = np.zeros((len(batch), 64), np.int64)
    for row, (start, end) in enumerate(pairwise(batch.offsets)):
        words = batch.data[start:end].tobytes().lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
        )
        hashes = map(xxhash.xxh64_intdigest, shingles, repeat(seed))
        while len(chunk := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)):
            bit_counts = (
                np.unpackbits(chunk.view(np.uint8))
                .reshape(-1, 64)
                .sum(axis=0, dtype=np.int32)
            )
            bit_votes[row] += 2 * bit_counts - len(chunk)
    return [np.packbits(bit_votes > 0).view(np.int64)]


def _compare_tiles(
    batches: Iterable[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edges = [np.empty((0, 2), np.int64)]
        for tile_pair in zip(batch["visitors"], batch["members"]):
            left, right = (tile.values.to_numpy() for tile in tile_pair)
            within_radius = (
                np.bitwise_count(left.view(np.uint64)[:, None] ^ right.view(np.uint64))
                <= radius
            )
            rows, columns = np.divmod(np.flatnonzero(within_radius), len(right))
            if len(rows):
                edges.append(
                    spanning_links(np.column_stack([left[rows], right[columns]]))
                )
        yield pa.record_batch(
            list(spanning_links(np.concatenate(edges)).T), ["one", "other"]
        )
