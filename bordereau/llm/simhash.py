"""Near-duplicate detection using 64-bit SimHash and the pigeonring filter (Qin and Xiao, 2018).

Each fingerprint is split into `m` segments arranged in a ring. If two fingerprints are within Hamming distance `d`,
there is a starting segment from which every chain of `l` segments differs in at most `l * d / m` bits. Candidates
are joined on the segments that match in such a chain, pruned by its distance budgets, then verified on all bits.

Identical fingerprints are deduplicated first. Oversized buckets are split recursively instead of compared pairwise:
their members share the bucket key bits, so a new ring is built over the remaining bits. Neither step loses matches.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import accumulate, combinations, repeat
from operator import and_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    expr,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from bordereau.functions.columns import collection_literal
from bordereau.llm.arrays import concat_ranges
from bordereau.llm.documents import (
    KEY,
    row_digest,
    is_line_subset,
    keyed,
    line_hashes,
    add_salt,
    drop_key_columns,
    with_group_minimum,
)
from bordereau.llm.tasks import apply_text_udf
from bordereau.llm.words import WordBatch
from bordereau.operators.graph import connected_components
from bordereau.sources.scratch import materialize, materialize_with_metrics

_SEED = 42
_ALL_BITS = -1
# Number of segments in a bucket key. A ring has max_distance + _KEY_SEGMENTS segments.
_KEY_SEGMENTS = 3


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Return the SimHash as a BIGINT, setting each bit that is set in over half of the XXH64 shingle hashes.

    ASCII letters are lowercased, and every occurrence of a shingle counts. A text shorter than `shingle_words`
    is a single shingle. Null or blank text has fingerprint 0.
    """
    return apply_text_udf(
        partial(_compute_fingerprints, shingle_words), "fingerprint long", text
    )["fingerprint"]


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the minimum id in its connected component.

    Fingerprints are connected if their Hamming distance is at most `max_distance`. Null and blank texts share
    fingerprint 0, and long texts are never truncated. Duplicate rows and ids are preserved. Rows with a null id are
    matched as usual; a component with only null ids has a null `component_id`. Empty input gives empty output.
    Other columns are neither read nor returned.
    """
    fingerprints = materialize(
        keyed(docs).select(
            *KEY, fingerprint("text", shingle_words).alias("fingerprint")
        ),
        "simhash",
    )
    return _assign_components(fingerprints, KEY, max_distance).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    uncut: DataFrame | None = None,
    min_words_left: int = 0,
) -> DataFrame:
    """Keep the row with the lowest id in each `near_duplicates` component, preserving all columns.

    Null ids sort last, ties are broken by the lowest text hash, and identical rows are deduplicated.

    Line deduplication can hide a near duplicate by leaving only its unique lines. Pass the original documents as
    `uncut` to first deduplicate rows by the same-id source text they were derived from. Such a row is also dropped
    if line removal took it below `min_words_left` words, since the removed content exists in other documents.
    """
    keyed_docs = keyed(docs).withColumn("key", row_digest())
    order_cols = [*KEY, "key"]
    feature_cols = [fingerprint("text", shingle_words).alias("fingerprint")]
    if uncut is not None:
        has_min_words = col("text").rlike(rf"\A(?:\s*+\S++){{{min_words_left}}}")
        feature_cols += [
            line_hashes("text").alias("lines"),
            has_min_words.alias("long_enough"),
        ]
    fingerprints = materialize(keyed_docs.select(*order_cols, *feature_cols), "simhash")
    if uncut is not None:
        fingerprints = _drop_remnants_and_source_duplicates(
            fingerprints,
            keyed(uncut).select("doc_id", *feature_cols),
            order_cols,
            max_distance,
        )
    # An inner join on a single non-null key lets deduplication and the join share one shuffle of the texts.
    retained_keys = (
        _assign_components(fingerprints, order_cols, max_distance)
        .where("chosen")
        .select("key")
        .distinct()
    )
    return drop_key_columns(
        keyed_docs.dropDuplicates(["key"]).join(retained_keys, "key")
    )


def close_pairs(
    fingerprints: DataFrame, max_distance: int = 2, max_bucket_size: int = 64
) -> DataFrame:
    """Return all pairs `one < other` within `max_distance` bits from a single-column table of BIGINT fingerprints.

    Buckets larger than `max_bucket_size` are split recursively. This affects performance but not the result.
    """
    if max_distance < 0:
        raise ValueError("max_distance must not be negative")
    # No ring can separate fingerprints that vary in at most max_distance bits.
    is_oversized = col("size") > max(max_bucket_size, 2**max_distance)
    pending = (
        fingerprints.toDF("fingerprint")
        .dropna()
        .withColumn("ring", lit(_ALL_BITS).cast("long"))
    )
    ring_masks, pair_dfs = [_ALL_BITS], []
    while ring_masks:
        # The number of chains and rings is bounded by max_distance, regardless of data size.
        ring_chains, chain_prefixes = _chain_literals(ring_masks, max_distance)
        buckets = (
            pending.distinct()
            .select("fingerprint", inline(ring_chains))
            .selectExpr("chain", "free", "fingerprint & ~free AS key", "fingerprint")
            # Fingerprints in a bucket differ only in its free bits, which also bounds the window partition size.
            .withColumn("size", count("*").over(Window.partitionBy("chain", "key")))
            .where("size > 1")
        )
        next_ring_masks = collect_set(when(is_oversized, col("free")))
        buckets, metrics = materialize_with_metrics(
            buckets, "simhash-buckets", rings=next_ring_masks
        )
        pair_dfs.append(
            _find_pairs_in_buckets(
                buckets.where(~is_oversized), chain_prefixes, max_distance
            )
        )
        pending = buckets.where(is_oversized).selectExpr("fingerprint", "free AS ring")
        ring_masks = list(metrics["rings"])
    return reduce(DataFrame.union, pair_dfs).distinct()


def _distance_budgets(max_distance: int) -> list[int]:
    """Return the maximum Hamming distance for each chain prefix, from one segment up to all but one."""
    num_segments = max_distance + _KEY_SEGMENTS
    return [length * max_distance // num_segments for length in range(1, num_segments)]


def _chains(ring_mask: int, max_distance: int) -> Iterator[tuple[int, list[int]]]:
    """Yield the free-bit mask and prefix masks of each chain over `ring_mask` that fits the distance budgets."""
    bits = [int(bit) for bit in 1 << np.arange(64) if ring_mask & int(bit)]
    budgets = _distance_budgets(max_distance)
    num_segments = len(budgets) + 1
    segments = [
        sum(bits[len(bits) * i // num_segments : len(bits) * (i + 1) // num_segments])
        for i in range(num_segments)
    ]
    for start in range(num_segments):
        *chain, last = segments[start:] + segments[:start]
        for mismatch_indices in combinations(range(len(chain)), budgets[-1]):
            if all(
                num_mismatches <= budgets[i]
                for num_mismatches, i in enumerate(mismatch_indices, 1)
            ):
                yield last + sum(chain[i] for i in mismatch_indices), list(
                    accumulate(chain)
                )


def _chain_literals(ring_masks: list[int], max_distance: int) -> tuple[Column, Column]:
    """Build lookup expressions from `ring` to its chain ids and free bits, and from `chain` to its prefix masks."""
    chains_by_ring = {ring_mask: [] for ring_mask in ring_masks}
    prefixes_by_chain = []
    for ring_mask in ring_masks:
        for free_mask, prefix_masks in _chains(ring_mask, max_distance):
            chains_by_ring[ring_mask].append(
                {"chain": len(prefixes_by_chain), "free": free_mask}
            )
            prefixes_by_chain.append(prefix_masks)
    return (
        collection_literal(
            chains_by_ring, "map<string, array<struct<chain: int, free: long>>>"
        )[expr("string(ring)")],
        collection_literal(prefixes_by_chain, "array<array<long>>")[col("chain")],
    )


def _find_pairs_in_buckets(
    buckets: DataFrame, prefixes: Column, max_distance: int
) -> DataFrame:
    left = buckets.selectExpr("chain", "key", "fingerprint AS one").withColumn(
        "prefixes", prefixes
    )
    right = buckets.selectExpr("chain", "key", "fingerprint AS other")
    budget_conditions = (
        expr(f"bit_count((one ^ other) & prefixes[{i}])") <= budget
        for i, budget in enumerate(_distance_budgets(max_distance))
    )
    return (
        left.join(right, ["chain", "key"])
        .where(reduce(and_, budget_conditions, expr("one < other")))
        .where(expr("bit_count(one ^ other)") <= max_distance)
        .select("one", "other")
    )


def _drop_remnants_and_source_duplicates(
    fingerprints: DataFrame,
    sources: DataFrame,
    order_cols: list[str],
    max_distance: int,
) -> DataFrame:
    """The `prints` without the remnants, and without those whose source is near that of an earlier one."""
    sources = sources.toDF(
        "doc_id", "fingerprint", "source_lines", "was_long_enough"
    ).distinct()
    matched = (
        fingerprints.drop("fingerprint")
        .join(sources, "doc_id")
        .where(is_line_subset("lines", "source_lines"))
    )
    is_remnant = expr("any(was_long_enough AND NOT long_enough) AS is_remnant")
    source_fingerprints = materialize(
        matched.groupBy(order_cols).agg(
            F.min("fingerprint").alias("fingerprint"), is_remnant
        ),
        "uncut",
    )
    duplicate_keys = (
        _assign_components(source_fingerprints, order_cols, max_distance)
        .where("NOT chosen")
        .select("key")
    )
    keys_to_drop = duplicate_keys.union(
        source_fingerprints.where("is_remnant").select("key")
    )
    return materialize(
        fingerprints.select(*order_cols, "fingerprint").join(
            keys_to_drop, "key", "left_anti"
        ),
        "simhash",
    )


def _assign_components(
    fingerprints: DataFrame, order_cols: list[str], max_distance: int
) -> DataFrame:
    """Add `component_id` to materialized fingerprints and flag each component's first by `order_cols` as `chosen`."""
    components = connected_components(
        close_pairs(fingerprints.select("fingerprint"), max_distance)
    )
    salted = add_salt(fingerprints, "doc_id").withColumn(
        "rank", struct(isnull("doc_id").alias("unnamed"), *order_cols)
    )
    # Pre-aggregate to avoid join skew: even a fingerprint shared by a third of the rows joins as one row per salt.
    partial_minimums = (
        salted.groupBy("fingerprint", col("salt").alias("cell"))
        .agg(F.min("rank").alias("best"))
        .join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        .withColumn("component", coalesce("component", "fingerprint"))
    )
    component_minimums = with_group_minimum(
        materialize(partial_minimums, "simhash-cells"), ["component"], "best"
    )
    return salted.join(
        component_minimums.withColumnRenamed("cell", "salt"), ["fingerprint", "salt"]
    ).selectExpr(
        *order_cols,
        "fingerprint",
        "minimum.doc_id AS component_id",
        "rank = minimum AS chosen",
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> dict:
    words = WordBatch.of(pc.ascii_lower(texts))
    shingle_lengths = np.clip(words.counts, 1, shingle_words)
    shingle_counts = words.counts - shingle_lengths + 1
    shingles = words.phrases(
        concat_ranges(words.offsets[:-1], shingle_counts),
        np.repeat(shingle_lengths, shingle_counts),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)),
        "<u8",
        shingle_counts.sum(),
    )

    nonempty_rows = np.flatnonzero(shingle_counts)
    starts = (np.cumsum(shingle_counts) - shingle_counts)[nonempty_rows]
    majority_bits = np.zeros((len(shingle_counts), 64), bool)
    for byte_index, hash_bytes in enumerate(
        np.ascontiguousarray(hashes.view(np.uint8).reshape(-1, 8).T)
    ):
        for bit in range(8):
            bit_counts = np.add.reduceat(hash_bytes >> bit & 1, starts, dtype=np.uint32)
            majority_bits[nonempty_rows, 8 * byte_index + bit] = (
                bit_counts > shingle_counts[nonempty_rows] // 2
            )
    return {
        "fingerprint": np.packbits(majority_bits, axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    }
