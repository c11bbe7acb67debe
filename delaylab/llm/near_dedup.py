"""Near-duplicate detection based on the Jaccard similarity of word shingles.

1. Compute a sketch per text. Texts with identical shingle sets collapse into one *node*, so exact duplicates
   add no further work.
2. Bucket nodes by locality-sensitive hashing (LSH) band. Buckets around the same node merge into a *candidate
   group* (the ``arena`` column), so near duplicates are compared about once instead of once per band.
3. Split candidate groups into *tiles* of bounded size. Each tile filters its pairs by matching bands, then by
   estimated similarity, then by exact similarity, and emits only the edges needed to span its components.
4. Compute connected components from the edges.

A large candidate group first compares a sample with all its members, which connects a large cluster of near
duplicates in linear time. Nodes outside the largest component are then compared with the remaining members.
Bucket sizes are therefore never capped, and a candidate pair is skipped only if it is already connected.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaylab.llm.components import connected_components
from delaylab.llm.corpus import (
    doc_id,
    select_first_per_group,
    map_texts,
    pack_rows,
    valid_utf8_text,
    text_hash,
    text_or_empty,
)
from delaylab.llm.hyperminhash import (
    N_BANDS,
    N_BUCKETS,
    REGISTERS_PER_BAND,
    estimate_jaccard,
    binomial_lower_bound,
    hash_shingles,
    compute_sketch,
)
from delaylab.llm.staging import StagingArea
from delaylab.operators.lookup import join_lookup, skew_aware_join
from delaylab.workspace import checkpoint

ROW_KEY = ("doc_id", "text_hash")
# A tile is a pair of blocks. A node's weight is its shingle count plus the sketch size, so blocks of short
# texts are bounded too.
MIN_BLOCK_WEIGHT = 16_000
MAX_BLOCK_WEIGHT = 128_000


@dataclass(frozen=True)
class SimilarityConfig:
    """The similarity threshold for near duplicates and the false negative rate allowed for each sketch filter.

    ``miss_rate`` applies to a pair exactly at the threshold; it is far lower for more similar pairs.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError("threshold must be in (0, 1] and shingle_words at least 1")
        if self.min_bands < 1:
            raise ValueError(
                "the bands cannot reach this miss_rate at so low a threshold"
            )

    @cached_property
    def min_bands(self) -> int:
        return binomial_lower_bound(
            N_BANDS, self.threshold**REGISTERS_PER_BAND, self.miss_rate
        )

    @cached_property
    def min_estimate(self) -> float:
        return (
            binomial_lower_bound(N_BUCKETS, self.threshold, self.miss_rate) - 0.5
        ) / N_BUCKETS

    def is_met(self, n_intersection: np.ndarray, n_union: np.ndarray) -> np.ndarray:
        """Check the Jaccard threshold in integer arithmetic, so that a pair exactly at the threshold matches."""
        ratio = Fraction(str(self.threshold)).limit_denominator()
        return n_intersection * ratio.denominator >= n_union * ratio.numerator


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the smallest id in the row's connected component, and the row with that id is ``kept``.
    A text shorter than one shingle counts as a single shingle. Null, empty and blank texts never match any
    text, including each other. A null id is kept only if its group has no non-null id. Rows with the same id
    in the same group get the same ``kept`` value.
    """
    return _assign_duplicate_groups(docs, similarity).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per duplicate group, the one with the smallest id. Texts without words are all kept."""
    duplicates = _assign_duplicate_groups(docs, similarity).filter(
        F.col("component").isNotNull()
    )
    rows = pack_rows(docs, text_hash())
    unique_rows = join_lookup(
        rows, duplicates.select(*ROW_KEY).distinct(), ROW_KEY, "anti"
    )
    canonical_rows = join_lookup(
        rows,
        duplicates.filter("kept").select(*ROW_KEY, "component").distinct(),
        ROW_KEY,
        "inner",
    )
    return unique_rows.select("row.*").union(
        select_first_per_group(canonical_rows, ["component"])
    )


def _assign_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Assign each row its duplicate group and ``kept`` flag. ``component`` is null for rows without duplicates."""
    with StagingArea("near-copies") as staging:
        sketches = staging.table(_compute_sketches(docs, similarity))
        first_row = F.min_by(
            F.struct("node", *ROW_KEY, "n_shingles", "bands"),
            F.struct(F.isnull("doc_id"), "doc_id"),
        )
        non_empty = sketches.filter(F.col("n_shingles") > 0)
        shingle_sets = non_empty.groupBy("set_hash").agg(
            first_row.alias("first"), F.count("*").alias("n")
        )
        nodes = staging.table(
            shingle_sets.select(
                "set_hash", "first.*", (F.col("n") > 1).alias("has_copies")
            )
        )

        members = staging.table(_build_candidate_groups(nodes, similarity, staging))
        candidates = nodes.join(
            staging.lookup(members.select("node").distinct()), "node", "semi"
        )
        keys = staging.table(candidates.select("node", *ROW_KEY))
        keyed_docs = docs.select(doc_id(), text_hash(), text_or_empty())
        matched = skew_aware_join(
            keyed_docs, keys, ROW_KEY, keys_from=sketches, match_nulls=True
        ).select("node", valid_utf8_text())
        texts = matched.dropDuplicates(["node"]).join(
            candidates.select("node", "bands"), "node"
        )
        components = _find_components(
            members, staging.table(texts), similarity, staging
        )

        with_groups = staging.join(
            sketches, _groups(nodes, components, staging), ["set_hash"], "left"
        )
        assigned = with_groups.withColumn(
            "component_id", F.coalesce("component_id", "doc_id")
        )
        is_kept = F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
        return checkpoint(
            assigned.select(
                *ROW_KEY, "n_shingles", "component", "component_id", is_kept
            )
        )


def _compute_sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_text(text: str) -> tuple:
        shingles = hash_shingles(text, similarity.shingle_words)
        bands = compute_sketch(shingles).view(np.int64) if len(shingles) else None
        return len(shingles), xxhash.xxh3_128_digest(shingles), bands

    sketches = map_texts(
        docs,
        lambda: sketch_text,
        "n_shingles long, set_hash binary, bands array<long>",
        [text_hash()],
    )
    return sketches.withColumn("node", F.monotonically_increasing_id())


def _build_candidate_groups(
    nodes: DataFrame, similarity: SimilarityConfig, staging: StagingArea
) -> DataFrame:
    """Return ``arena``, ``node`` and ``weight``, such that any two nodes with enough matching bands share a group.

    A bucket's ``lead`` is its smallest node, and a node's ``home`` is the smallest lead across its buckets. Each
    bucket uses its lead's ``home`` as its group id (``arena``). Nodes with too few shared buckets cannot match
    and are dropped, which prunes the many documents that have only boilerplate in common.
    """
    bands = nodes.select(
        "node", "n_shingles", F.posexplode("bands").alias("band", "key")
    )
    buckets = bands.select(
        "node", "n_shingles", F.xxhash64("band", "key").alias("bucket")
    )
    bucket_stats = buckets.groupBy("bucket").agg(
        F.min("node").alias("lead"), F.count("*").alias("n_nodes")
    )
    shared_buckets = staging.join(
        buckets, bucket_stats.filter(F.col("n_nodes") > 1).drop("n_nodes"), ["bucket"]
    )
    leads_per_node = shared_buckets.groupBy("node", "n_shingles").agg(
        F.collect_list("lead").alias("leads")
    )
    candidates = staging.table(
        leads_per_node.filter(F.size("leads") >= similarity.min_bands)
    )

    group_lookup = candidates.select(
        F.col("node").alias("lead"), F.array_min("leads").alias("home")
    )
    weight = (F.col("n_shingles") + N_BUCKETS).alias("weight")
    node_leads = candidates.select(
        "node", weight, F.explode(F.array_distinct("leads")).alias("lead")
    )
    group_id = F.coalesce("home", "lead").alias("arena")
    return (
        staging.join(node_leads, group_lookup, ["lead"], "left")
        .select(group_id, "node", "weight")
        .distinct()
    )


def _find_components(
    members: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    staging: StagingArea,
) -> DataFrame:
    """Find connected components in two passes per group: pairs with a sampled node, then unresolved pairs."""
    sampling_factors = members.groupBy("arena").agg(
        F.ceil(F.sum("weight") / MIN_BLOCK_WEIGHT).alias("one_in")
    )
    flagged = staging.join(members, sampling_factors, ["arena"]).withColumn(
        "probe", _hash_bucket("sample", F.col("one_in")) == 0
    )
    edges = _verify_candidate_pairs(
        flagged.withColumn("component", F.col("node")), texts, similarity, staging
    )
    components = connected_components(edges, staging)

    unsampled = flagged.filter(~F.col("probe")).join(components, "node", "left")
    unsampled = unsampled.withColumn("component", F.coalesce("component", "node"))
    component_weights = unsampled.groupBy("arena", "component").agg(
        F.sum("weight").alias("weight")
    )
    largest_component = F.max_by("component", F.struct("weight", "component")).alias(
        "main"
    )
    group_stats = component_weights.groupBy("arena").agg(
        largest_component, F.count("*").alias("n_parts")
    )
    unresolved = staging.join(
        unsampled, group_stats.filter(F.col("n_parts") > 1), ["arena"]
    )
    if unresolved.isEmpty():
        return components
    second_pass = unresolved.withColumn("probe", F.col("component") != F.col("main"))
    edges = _verify_candidate_pairs(second_pass, texts, similarity, staging)
    return connected_components(edges.union(components), staging)


def _verify_candidate_pairs(
    members: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    staging: StagingArea,
) -> DataFrame:
    """Compare each ``probe`` node with all members of its group and return edges between matching components.

    The first blocks of a group hold its probes, and each of them forms a tile with every later block. Probes
    are replicated to every non-probe block, so the size of those blocks scales with the total probe weight.
    """
    probe_weight, other_weight = (
        F.sum(F.when(F.col("probe") == flag, F.col("weight")).otherwise(0))
        for flag in (True, False)
    )
    block_weight = F.least(
        F.greatest(probe_weight, F.lit(MIN_BLOCK_WEIGHT)), F.lit(MAX_BLOCK_WEIGHT)
    )
    block_counts = members.groupBy("arena").agg(
        F.ceil(probe_weight / MAX_BLOCK_WEIGHT).alias("n_probing"),
        F.ceil(other_weight / block_weight).alias("n_other"),
    )
    n_probing = F.col("n_probing")
    n_other = F.col("n_other")
    block = F.when(F.col("probe"), _hash_bucket("block", n_probing)).otherwise(
        n_probing + _hash_bucket("block", n_other)
    )
    last_partner = F.when(F.col("probe"), n_probing + n_other).otherwise(n_probing) - 1
    with_texts = staging.join(
        members, block_counts.filter(n_probing > 0), ["arena"]
    ).join(texts, "node")
    replicated = with_texts.select(
        "*",
        block.alias("block"),
        F.explode(F.sequence(F.lit(0), last_partner)).alias("partner"),
    )
    tile_rows = replicated.filter(
        (F.col("block") != F.col("partner")) | (n_probing + n_other == 1)
    ).select(
        "arena",
        F.least("block", "partner").alias("first_block"),
        F.greatest("block", "partner").alias("second_block"),
        *("probe", "component", "bands", "text"),
    )
    tiles = tile_rows.groupBy("arena", "first_block", "second_block")
    return staging.table(
        tiles.applyInArrow(
            lambda tile: _tile_links(tile, similarity), "high long, low long"
        )
    )


def _hash_bucket(salt: str, n_buckets: Column) -> Column:
    return F.pmod(F.xxhash64(F.lit(salt), "node"), n_buckets)


def _tile_links(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Merge matching components within a tile and return an edge from each to the smallest id it merged with."""
    shingle_sets = [
        hash_shingles(text, similarity.shingle_words)
        for text in tile["text"].to_pylist()
    ]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    vocabulary, codes = np.unique(np.concatenate(shingle_sets), return_inverse=True)
    encoded_sets = np.split(codes, np.cumsum(sizes)[:-1])
    bands = tile["bands"].combine_chunks().flatten().to_numpy().reshape(-1, N_BANDS)
    registers = bands.view(np.uint16)

    initial_labels = tile["component"].to_numpy()
    labels = initial_labels.copy()
    in_probe = np.zeros(len(vocabulary), bool)
    for probe in np.flatnonzero(tile["probe"].to_numpy()):
        candidates = np.flatnonzero(labels != labels[probe])
        candidates = candidates[
            (bands[candidates] == bands[probe]).sum(axis=1) >= similarity.min_bands
        ]
        if not len(candidates):
            continue
        candidates = candidates[
            estimate_jaccard(registers[probe], registers[candidates])
            >= similarity.min_estimate
        ]
        in_probe[encoded_sets[probe]] = True
        n_intersection = np.array(
            [np.count_nonzero(in_probe[encoded_sets[i]]) for i in candidates], np.int64
        )
        in_probe[encoded_sets[probe]] = False
        matches = candidates[
            similarity.is_met(
                n_intersection, sizes[probe] + sizes[candidates] - n_intersection
            )
        ]
        merged_labels = labels[np.append(matches, probe)]
        labels[np.isin(labels, merged_labels)] = merged_labels.min()
    high, first_index = np.unique(initial_labels, return_index=True)
    return pa.table({"high": high, "low": labels[first_index]}).filter(
        high != labels[first_index]
    )


def _groups(nodes: DataFrame, components: DataFrame, staging: StagingArea) -> DataFrame:
    """Return ``component`` and ``component_id`` for each ``set_hash`` that has exact or near duplicates."""
    roots = components.select(F.col("component").alias("node"), "component").distinct()
    labelled = nodes.join(staging.lookup(components.union(roots)), "node", "left")
    duplicates = labelled.filter(F.col("has_copies") | F.col("component").isNotNull())
    shingle_sets = staging.table(
        duplicates.select(
            "set_hash", "doc_id", F.coalesce("component", "node").alias("component")
        )
    )
    component_ids = shingle_sets.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    return staging.join(shingle_sets, component_ids, ["component"]).drop("doc_id")
