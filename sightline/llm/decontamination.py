"""Detect benchmark passages in training documents using spaced seeds and only built-in DataFrame functions.

A mask such as ``111010111`` hashes the tokens at its 1 positions and ignores those at its 0 positions. The masks
are chosen so that, for any allowed set of substitutions in a window, at least one mask avoids them all. Joining
document hashes to benchmark hashes therefore has no false negatives, and only the tokens around a hit need to
be compared.
"""

import warnings
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    expr,
    get,
    greatest,
    inline,
    isnotnull,
    lit,
    lower,
    regexp_extract_all,
    stack,
    struct,
    transform,
    xxhash64,
)

from sightline.limits import can_broadcast
from sightline.llm.documents import (
    DOC_KEY_COLUMNS,
    with_doc_key,
    sanitized_text,
    restore_null_ids,
    exclude_documents,
)
from sightline.operators.joins import broadcast_if_small, join_lookup
from sightline.workspace import stage

# A token is a run of letters and digits, or a single CJK character, as those scripts are written without spaces.
_CJK_RANGES = r"\x{3040}-\x{30ff}\x{3400}-\x{9fff}"
_TOKEN_PATTERN = rf"[\p{{L}}\p{{N}}\p{{M}}&&[^{_CJK_RANGES}]]+|[{_CJK_RANGES}]"


@dataclass(frozen=True)
class SeedScheme:
    """Spaced seed settings. An overlap matches ``window`` tokens of an item with at most ``substitutions`` mismatches.

    Items shorter than the window must match in full, with at most one mismatch (none if ``substitutions`` is 0).
    ``short_masks`` are additional masks for these items. Items with fewer than ``shortest`` tokens could match by
    chance, so they are skipped and counted in a warning. Masks that could miss an overlap raise ``ValueError``.
    """

    masks: tuple[str, ...] = ("1111111", "111010111", "111010000111")
    window: int = 13
    substitutions: int = 2
    shortest: int = 8
    short_masks: tuple[str, ...] = ("111011", "110111")

    def __post_init__(self) -> None:
        if not (self.placements and self.short_placements):
            raise ValueError("No mask fits into the shortest item.")

    @property
    def all_masks(self) -> tuple[str, ...]:
        return (*self.masks, *self.short_masks)

    @property
    def short_substitutions(self) -> int:
        return min(self.substitutions, 1)

    @cached_property
    def placements(self) -> list[tuple[int, int]]:
        """The (mask index, window offset) pairs, of which at least one avoids any allowed set of substitutions."""
        return _choose_mask_placements(self.masks, self.window, self.substitutions)

    @cached_property
    def short_placements(self) -> list[tuple[int, int]]:
        """The placements for items shorter than the window, limited to their first ``shortest`` tokens."""
        return _choose_mask_placements(
            self.all_masks, min(self.shortest, self.window), self.short_substitutions
        )

    def seed(self, mask_index: int, tokens_col: str, start: Column) -> Column:
        """Hash the tokens selected by the given mask when it is aligned at ``start``."""
        offsets = (
            offset
            for offset, bit in enumerate(self.all_masks[mask_index])
            if bit == "1"
        )
        return xxhash64(
            lit(mask_index), *(get(tokens_col, start + offset) for offset in offsets)
        )


def _choose_mask_placements(
    masks: tuple[str, ...], num_tokens: int, substitutions: int
) -> list[tuple[int, int]]:
    """Greedily pick (mask index, offset) pairs to cover every substitution pattern. Return [] if no mask fits."""
    hashed_positions = {
        (mask_index, offset): {
            offset + position for position, bit in enumerate(mask) if bit == "1"
        }
        for mask_index, mask in enumerate(masks)
        for offset in range(num_tokens - len(mask) + 1)
    }
    if not hashed_positions:
        return []
    selected = [(masks.index(min(masks, key=len)), 0)]
    uncovered = [
        set(positions) for positions in combinations(range(num_tokens), substitutions)
    ]
    while uncovered := [
        pattern for pattern in uncovered if pattern & hashed_positions[selected[-1]]
    ]:
        selected.append(
            max(
                hashed_positions,
                key=lambda pair: sum(map(hashed_positions[pair].isdisjoint, uncovered)),
            )
        )
        if not any(map(hashed_positions[selected[-1]].isdisjoint, uncovered)):
            raise ValueError(
                f"The masks miss substitutions at {sorted(uncovered[0])} of {num_tokens} tokens."
            )
    return selected


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, scheme: SeedScheme = SeedScheme()
) -> DataFrame:
    """Return one row per document span that overlaps an item in ``benchmark`` (``item_id``, ``text``).

    A span covers the tokens in ``[start, end)``, and ``substitutions`` is the maximum over its windows.
    Case, punctuation and whitespace are ignored. A window matching several items is assigned to the closest,
    with ties broken by smallest ``item_id``. Duplicate documents are reported once, and null text never matches.
    """
    return restore_null_ids(_compute_overlaps(docs, benchmark, scheme), "doc_id").drop(
        "text_hash"
    )


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, scheme: SeedScheme = SeedScheme()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_overlaps`` and ``longest_overlap`` (in tokens) for each row."""
    longest = F.max(col("end") - col("start")).cast("bigint").alias("longest_overlap")
    stats = (
        _compute_overlaps(docs, benchmark, scheme)
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(count("*").alias("n_overlaps"), longest)
    )
    report = with_doc_key(docs).join(
        broadcast_if_small(stage(stats, "contaminated")), DOC_KEY_COLUMNS, "left"
    )
    flagged = report.select(
        "doc_id",
        isnotnull("n_overlaps").alias("contaminated"),
        "n_overlaps",
        "longest_overlap",
    )
    return restore_null_ids(flagged.na.fill(0), "doc_id")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, scheme: SeedScheme = SeedScheme()
) -> DataFrame:
    """Drop rows that overlap a benchmark item, preserving all columns. An empty benchmark drops nothing."""
    return exclude_documents(docs, _compute_overlaps(docs, benchmark, scheme))


def find_skipped_items(
    benchmark: DataFrame, scheme: SeedScheme = SeedScheme()
) -> DataFrame:
    """Return ``item_id`` and ``n_tokens`` for items that are too short to search for, including empty ones."""
    token_counts = _tokenize_items(benchmark).select(
        "item_id", F.size("tokens").alias("n_tokens")
    )
    return token_counts.filter(col("n_tokens") < scheme.shortest)


def _compute_overlaps(
    docs: DataFrame, benchmark: DataFrame, scheme: SeedScheme
) -> DataFrame:
    size = F.size("tokens")
    counts = count_if(size < scheme.shortest), count_if(
        size.between(scheme.shortest, scheme.window - 1)
    )
    num_skipped, num_short = _tokenize_items(benchmark).agg(*counts).first()
    if num_skipped:
        message = f"{num_skipped} benchmark items have fewer than {scheme.shortest} tokens and are not searched for."
        warnings.warn(f"{message} unsearched_items() lists them.", stacklevel=3)
    num_masks = len(scheme.all_masks if num_short else scheme.masks)
    index = stage(_build_seed_index(benchmark, scheme), "seed_index")
    hits = stage(
        _find_seed_hits(
            docs, stage(index.select("seed").distinct(), "seeds"), scheme, num_masks
        ),
        "seed_hits",
    )
    return _merge_windows(
        _verify_candidates(join_lookup(hits, index, "seed", "inner"), scheme)
    )


def _tokenize_items(benchmark: DataFrame) -> DataFrame:
    return benchmark.select("item_id", sanitized_text().alias("text")).select(
        "item_id", _token_hashes()
    )


def _token_hashes() -> Column:
    words = regexp_extract_all(lower("text"), lit(_TOKEN_PATTERN), 0)
    return transform(words, lambda word: xxhash64(word)).alias("tokens")


def _build_seed_index(benchmark: DataFrame, scheme: SeedScheme) -> DataFrame:
    """Return one row per distinct benchmark ``passage`` and mask placement, with its ``seed`` and ``offset``."""
    items = _tokenize_items(benchmark)
    starts = f"sequence(1, greatest(size(tokens) - {scheme.window} + 1, 1))"
    windows = f"transform({starts}, at -> slice(tokens, at, {scheme.window}))"
    passages = items.selectExpr("item_id", f"explode({windows}) AS passage").filter(
        F.size("passage") >= scheme.shortest
    )
    is_full_window = F.size("passage") == scheme.window
    seeds = (
        struct(
            scheme.seed(mask_index, "passage", lit(offset)).alias("seed"),
            lit(offset).alias("offset"),
            condition.alias("fits"),
        )
        for placements, condition in [
            (scheme.placements, is_full_window),
            (scheme.short_placements, ~is_full_window),
        ]
        for mask_index, offset in placements
    )
    distinct_passages = passages.groupBy("passage").agg(
        F.min("item_id").alias("item_id")
    )
    return (
        distinct_passages.select("*", inline(array(*seeds))).filter("fits").drop("fits")
    )


def _find_seed_hits(
    docs: DataFrame, seeds: DataFrame, scheme: SeedScheme, num_masks: int
) -> DataFrame:
    """Find positions where one of the first ``num_masks`` masks matches ``seeds``, with nearby tokens as ``context``.

    If the seeds can be broadcast, this takes one pass without a shuffle, regardless of corpus size.
    Otherwise only hashes are shuffled, and documents with a hit are then tokenized again.
    """
    tokenized = with_doc_key(docs).select(*DOC_KEY_COLUMNS, _token_hashes())
    positions = tokenized.select(
        "*", expr("explode(sequence(0, greatest(size(tokens) - 1, 0))) AS position")
    )
    hashes = (
        scheme.seed(mask_index, "tokens", col("position"))
        for mask_index in range(num_masks)
    )
    doc_seeds = positions.select("*", stack(lit(num_masks), *hashes).alias("seed"))
    if can_broadcast(seeds):
        hits = doc_seeds.join(broadcast(seeds), "seed", "left_semi")
    else:
        grouped_hits = join_lookup(
            doc_seeds.drop("tokens"), seeds, "seed", "left_semi"
        ).groupBy(*DOC_KEY_COLUMNS)
        hits_by_doc = stage(
            grouped_hits.agg(collect_set(struct("position", "seed")).alias("hits")),
            "hit_lists",
        )
        matched_docs = (
            with_doc_key(docs)
            .join(broadcast_if_small(hits_by_doc), DOC_KEY_COLUMNS)
            .select(*DOC_KEY_COLUMNS, "hits", _token_hashes())
        )
        hits = matched_docs.select(*DOC_KEY_COLUMNS, "tokens", inline("hits"))
    start = greatest(col("position") - (scheme.window - 1), lit(0))
    context = F.slice("tokens", start + 1, 2 * scheme.window - 1)
    return hits.select(
        *DOC_KEY_COLUMNS,
        "seed",
        "position",
        start.alias("context_start"),
        context.alias("context"),
    )


def _verify_candidates(candidates: DataFrame, scheme: SeedScheme) -> DataFrame:
    """Compare each hit's window with its passage, token by token, and keep the closest passage per window."""
    aligned = candidates.withColumn("start", expr("position - offset"))
    in_bounds = aligned.filter(
        "start >= 0 AND start + size(passage) <= context_start + size(context)"
    )
    mismatch_sql = (
        "if(get(context, start - context_start + {0}) != get(passage, {0}), 1, 0)"
    )
    compared = in_bounds.withColumn(
        "substitutions",
        expr(" + ".join(map(mismatch_sql.format, range(scheme.window)))),
    )
    max_substitutions = f"if(size(passage) = {scheme.window}, {scheme.substitutions}, {scheme.short_substitutions})"
    verified = compared.filter(f"substitutions <= {max_substitutions}")
    best_match = expr(
        "min(struct(substitutions, item_id, start + size(passage) AS end)) AS closest"
    )
    return (
        verified.groupBy(*DOC_KEY_COLUMNS, "start")
        .agg(best_match)
        .select(*DOC_KEY_COLUMNS, "start", "closest.*")
    )


def _merge_windows(matches: DataFrame) -> DataFrame:
    window_spec = Window.partitionBy(*DOC_KEY_COLUMNS, "item_id").orderBy("start")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = matches.withColumn(
        "opens", (col("start") > coalesce(prev_max_end, lit(-1))).cast("int")
    )
    spans = flagged.withColumn("stretch", F.sum("opens").over(window_spec)).groupBy(
        *DOC_KEY_COLUMNS, "item_id", "stretch"
    )
    span_aggs = (
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.max("substitutions").alias("substitutions"),
    )
    return spans.agg(*span_aggs).drop("stretch")
