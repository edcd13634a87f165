"""Cluster near-duplicate texts with MinHash LSH, without enumerating the pairs in a bucket.

1. Compute the band keys of every text. Texts in a bucket join the *candidate group* of its minimum
   id (the pivot), so duplicates that collide in many bands end up in only a few groups.
2. Split each candidate group into *tiles* of bounded size. A task verifies the collisions in a tile
   and emits a spanning forest of its edges.
3. Compute connected components from the edges with large-star and small-star iterations.
4. If a group needed several tiles and still spans several components, compare the texts outside
   its largest component with all others, block by block, so that no edge is missed. If there are
   many such texts, an exact ``prefix_filter`` splits the group first.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tallyhouse import scratch
from tallyhouse.llm.arrays import (
    lengths_to_offsets,
    find_run_offsets,
    split_batches_by_size,
    rebatch_by_key,
)
from tallyhouse.llm.minhash import MinHash
from tallyhouse.llm.prefix_filter import regroup_by_prefix
from tallyhouse.llm.shingles import build_shingle_sets
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import join_lookup, join_skewed
from tallyhouse.session import get_shuffle_partitions

TILE_TEXTS = 512
# When sizing tiles, a long text counts as one extra row per this many bytes.
_MEMBERSHIP_ROW_BYTES = 2_048
# Replicating a text to more tiles than this costs more than filtering it by its rarest shingles.
_MAX_OUTER_BLOCKS = 8
# Texts are hashed in batches that fit in the CPU cache.
_BATCH_BYTES = 512 * 1024


def find_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), tile_texts: int = TILE_TEXTS
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    The component id is the minimum id among transitively similar texts, and that document is kept.
    Null texts and texts without words match nothing. Rows that share an id are treated as one
    document with several texts. Rows with a null id are not compared: they have no component and
    are kept. Other columns are ignored, and empty input produces empty output.
    """
    texts = docs.select(col("doc_id").cast("bigint").alias("id"), "text")
    output_dir = scratch.create_scratch_dir(docs.sparkSession, "components")
    with scratch.cleanup(), scratch.releasing_shuffles(docs.sparkSession):
        sketches = scratch.materialize(compute_sketches(texts, minhash))
        roots = find_similar_components(texts, sketches, minhash, tile_texts)
        labelled = sketches.join(roots.hint("shuffle_hash"), "id", "left").select(
            col("id").alias("doc_id"),
            "n_shingles",
            coalesce("root", "id").alias("component_id"),
            col("root").isNull().alias("kept"),
        )
        return scratch.materialize(labelled, output_dir)


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` marks as kept, with all of their columns."""
    duplicate_ids = (
        find_near_duplicates(docs, minhash).filter(~col("kept")).select("doc_id")
    )
    return docs.join(
        duplicate_ids.hint("shuffle_hash"), docs.doc_id == duplicate_ids.doc_id, "anti"
    )


def compute_sketches(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Map rows of ``id`` and ``text`` to ``id``, ``n_shingles`` and LSH band keys (``bands``)."""

    def sketch_batches(batches):
        for batch in split_batches_by_size(batches, "text", _BATCH_BYTES):
            shingle_sets = build_shingle_sets(batch["text"], minhash.shingle_words)
            sizes = np.diff(shingle_sets.bounds)
            keys = minhash.bands(minhash.signatures(shingle_sets))[sizes > 0]
            bands = pa.ListArray.from_arrays(
                lengths_to_offsets((sizes > 0) * keys.shape[1]), keys.ravel()
            )
            yield pa.record_batch(
                {"id": batch["id"], "n_shingles": sizes, "bands": bands}
            )

    return texts.select("id", "text").mapInArrow(
        sketch_batches, "id bigint, n_shingles bigint, bands array<bigint>"
    )


def find_similar_components(
    texts: DataFrame,
    sketches: DataFrame,
    minhash: MinHash,
    tile_texts: int = TILE_TEXTS,
) -> DataFrame:
    """Map each ``id`` to ``root``, the minimum id in its connected component.

    ``sketches`` is the materialized output of ``compute_sketches``. Roots themselves are omitted.
    """
    weight = least(
        ceil(octet_length("text") / _MEMBERSHIP_ROW_BYTES), lit(max(tile_texts // 4, 1))
    )
    candidates = scratch.materialize(
        texts.select("id", "text", weight.alias("weight")).join(
            _find_candidate_groups(sketches).hint("shuffle_hash"), "id"
        )
    )
    oversized_groups = scratch.materialize(
        _explode_memberships(candidates)
        .groupBy("pivot")
        .agg(ceil(F.sum("weight") / tile_texts).alias("blocks"))
        .filter(col("blocks") > 1)
    )
    roots = _resolve_components(
        _verify_candidates(_assign_initial_tiles(candidates, oversized_groups), minhash)
    )
    if oversized_groups.isEmpty():
        return roots
    memberships = (
        join_lookup(_explode_memberships(candidates), oversized_groups, "pivot", "semi")
        .join(roots, "id", "left")
        .withColumn("component", coalesce("root", "id"))
    )
    extra_edges = _verify_candidates(
        _assign_remaining_tiles(memberships, minhash, tile_texts), minhash
    )
    if extra_edges.isEmpty():
        return roots
    # These edges connect whole components, so members only need their roots remapped.
    merged_roots = _resolve_components(extra_edges)
    remapped = join_skewed(roots, merged_roots.toDF("root", "new_root"), "root", "left")
    return merged_roots.union(remapped.select("id", coalesce("new_root", "root")))


def _resolve_components(edges: DataFrame) -> DataFrame:
    """Map ``id`` to ``root``, given materialized edges from a larger ``id`` to a smaller ``root``.

    Most clusters are already star graphs after tile verification. Only the rest go through the
    iterative connected components algorithm.
    """
    endpoints = edges.select("id", lit(1).alias("roots")).union(
        edges.select("root", lit(0))
    )
    is_unresolved = (F.sum("roots") > 0) & (count("*") > 1)
    unresolved_nodes = (
        endpoints.groupBy("id").agg(is_unresolved.alias("is_knot")).filter("is_knot")
    )
    unresolved_edges = join_skewed(edges, unresolved_nodes, "id", "semi")
    unresolved_roots = scratch.materialize(
        unresolved_edges.select(explode(array("id", "root")).alias("root")).distinct()
    )
    resolved = connected_components(
        join_lookup(edges, unresolved_roots, "root", "semi")
    )
    star_edges = join_lookup(edges, unresolved_roots, "root", "anti").select(
        "id", "root"
    )
    return scratch.materialize(star_edges.union(resolved))


def _find_candidate_groups(sketches: DataFrame) -> DataFrame:
    """Return each colliding ``id`` with its ``pivots``. Texts in the same bucket share a pivot."""
    band_keys = sketches.filter(col("id").isNotNull()).select(
        "id", explode("bands").alias("band")
    )
    buckets = (
        band_keys.groupBy("band")
        .agg(F.min("id").alias("pivot"), count("*").alias("size"))
        .filter(col("size") > 1)
        .drop("size")
    )
    members = scratch.materialize(
        join_skewed(band_keys, buckets, "band").drop("band").distinct()
    )
    # Replacing each pivot with its own minimum pivot merges most of a cluster's candidate groups.
    min_pivots = members.groupBy(col("id").alias("pivot")).agg(
        F.min("pivot").alias("least")
    )
    remapped = join_skewed(members, min_pivots, "pivot")
    return remapped.groupBy("id").agg(collect_set("least").alias("pivots"))


def _explode_memberships(candidates: DataFrame) -> DataFrame:
    return candidates.withColumn("pivot", explode("pivots")).drop("pivots")


def _assign_initial_tiles(
    candidates: DataFrame, oversized_groups: DataFrame
) -> DataFrame:
    """Assign one tile per group. Oversized groups are split with two salts so tiles overlap."""
    salts = sequence(lit(0), col("blocks").isNotNull().cast("int"))
    block = pmod(xxhash64("id", "pivot", "deal"), coalesce("blocks", lit(1)))
    return (
        join_lookup(_explode_memberships(candidates), oversized_groups, "pivot", "left")
        .withColumn("deal", explode(salts))
        .select(_tile_id(col("deal"), block), col("id").alias("component"), "text")
    )


def _assign_remaining_tiles(
    memberships: DataFrame, minhash: MinHash, tile_texts: int
) -> DataFrame:
    """Assign tiles that cover every similar pair in a group that is not yet connected."""
    unresolved_groups = _find_unresolved_groups(memberships, tile_texts)
    is_large = col("outer_blocks") > _MAX_OUTER_BLOCKS
    tiles = _build_block_pair_tiles(memberships, unresolved_groups.filter(~is_large))
    if unresolved_groups.filter(is_large).isEmpty():
        return tiles
    regrouped = regroup_by_prefix(
        join_lookup(memberships, unresolved_groups.filter(is_large), "pivot", "semi"),
        minhash,
    )
    return tiles.union(
        _build_block_pair_tiles(
            regrouped, _find_unresolved_groups(regrouped, tile_texts)
        )
    )


def _find_unresolved_groups(memberships: DataFrame, tile_texts: int) -> DataFrame:
    """Find each ``pivot`` whose group spans several components.

    Returns its ``largest`` component and the number of blocks inside and outside that component.
    """
    outer_blocks = ceil((F.sum("weight") - F.max("weight")) / tile_texts)
    return scratch.materialize(
        memberships.groupBy("pivot", "component")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("pivot")
        .agg(
            max_by("component", "weight").alias("largest"),
            outer_blocks.alias("outer_blocks"),
            ceil(F.max("weight") / tile_texts).alias("inner_blocks"),
        )
        .filter(col("outer_blocks") > 0)
    )


def _build_block_pair_tiles(
    memberships: DataFrame, unresolved_groups: DataFrame
) -> DataFrame:
    """Build a tile for each pair of blocks that includes an outer block.

    Inner blocks are numbered last. They are already connected, so they are not paired together.
    """
    n_outer = col("outer_blocks")
    n_inner = col("inner_blocks")
    id_hash = xxhash64("id")
    in_largest = col("component") == col("largest")
    block = when(in_largest, n_outer + pmod(id_hash, n_inner)).otherwise(
        pmod(id_hash, n_outer)
    )
    n_partners = when(in_largest, n_outer).otherwise(n_outer + n_inner)
    return (
        join_lookup(memberships, unresolved_groups, "pivot")
        .withColumn("partner", explode(sequence(lit(0), n_partners - 1)))
        .select(
            _tile_id(least(block, "partner"), greatest(block, "partner")),
            "component",
            "text",
        )
    )


def _tile_id(*coordinates: Column) -> Column:
    return xxhash64("pivot", *coordinates).alias("tile")


def _verify_candidates(tiles: DataFrame, minhash: MinHash) -> DataFrame:
    """Return materialized edges between the components of similar texts that share a tile."""

    def verify_batches(batches):
        for batch in rebatch_by_key(batches, "tile", "text", _BATCH_BYTES):
            edges = minhash.links(
                build_shingle_sets(batch["text"], minhash.shingle_words),
                batch["component"].to_numpy(),
                find_run_offsets(batch["tile"].to_numpy()),
            )
            endpoints = np.array(list(edges), np.int64).reshape(-1, 2)
            yield pa.record_batch(
                {"id": endpoints.max(axis=1), "root": endpoints.min(axis=1)}
            )

    # Duplicates compress so well that adaptive execution would coalesce many tiles into one task.
    partitioned_tiles = tiles.repartition(
        get_shuffle_partitions(tiles.sparkSession), "tile"
    )
    sorted_tiles = partitioned_tiles.sortWithinPartitions("tile", "component")
    edges = sorted_tiles.mapInArrow(verify_batches, "id bigint, root bigint")
    return scratch.materialize(edges.distinct())
