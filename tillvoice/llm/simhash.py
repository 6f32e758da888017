"""Near-duplicate detection with SimHash fingerprints and sharded BK-trees.

By the pigeonhole principle, fingerprints within Hamming distance r match exactly in at least one of
any r + 1 disjoint bit blocks. Fingerprints that match in a block form a cell, so each one only has
to probe the trees that hold its own cells. Oversized cells are split recursively on their remaining
bits, which bounds the size of every tree without losing any edges.
"""

import math
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    map_from_arrays,
    nullif,
    pmod,
    sort_array,
    xxhash64,
)

from tillvoice.llm.batches import Batches, apply_text_udf
from tillvoice.llm.bktree import BITS, BKTree
from tillvoice.llm.corpus import NULL_ID_SENTINEL, document_key
from tillvoice.operators.components import connected_components
from tillvoice.operators.joins import skew_join
from tillvoice.operators.skew import fits_broadcast
from tillvoice.sources.workspace import materialize

_SEED = 42
# Target number of fingerprints per shard. Cells are combined into shards because most are tiny.
_SHARD_SIZE = 256
# Each shard's probes are split into this many groups to bound the memory of one tree traversal.
_PROBE_GROUPS = 4


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute a signed 64-bit SimHash: the bits set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text shorter than a shingle
    is treated as one shingle, and a text without words has a fingerprint of zero.
    """
    words = text.lower().split()
    shingles = zip(*(words[shift:] for shift in range(min(shingle_words, len(words)))))
    digests = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED))
    hashes = np.fromiter(digests, np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2, cell_size: int = 1024
) -> DataFrame:
    """Group documents into connected components of fingerprints within Hamming distance `radius`.

    Returns one row per input row with `doc_id`, `key`, `fingerprint`, `component_id` (the smallest
    id in the group) and `kept` (whether the document is the group's representative). Null ids sort
    last, so a group with only null ids has a null `component_id`. Duplicate rows get the same
    result. Null and empty texts share the fingerprint zero, which is matched like any other.
    """
    simhash = apply_text_udf(partial(fingerprint, shingle_words=shingle_words), "long")
    hashed_docs = materialize(
        docs.select("doc_id", document_key().alias("key"), simhash.alias("fingerprint"))
    )
    fingerprints = materialize(
        hashed_docs.groupBy("fingerprint").agg(F.min("key").alias("first"))
    )
    components = connected_components(
        find_spanning_edges(fingerprints, radius, cell_size)
    )
    members = materialize(
        fingerprints.join(components.toDF("fingerprint", "component"), "fingerprint")
    )
    representatives = members.groupBy("component").agg(F.min("first").alias("leader"))
    assignments = skew_join(
        members, representatives, on="component", spread_by="fingerprint"
    )
    groups = fingerprints.join(
        assignments.select("fingerprint", "leader"), "fingerprint", "left"
    ).select("fingerprint", coalesce("leader", "first").alias("leader"))
    return skew_join(hashed_docs, groups, on="fingerprint", spread_by="key").select(
        "doc_id",
        "key",
        "fingerprint",
        nullif("leader.id", lit(NULL_ID_SENTINEL)).alias("component_id"),
        (col("key") == col("leader")).alias("kept"),
    )


def find_spanning_edges(
    fingerprints: DataFrame, radius: int, cell_size: int = 1024
) -> DataFrame:
    """Return edges (`a`, `b`) that give the same components as all pairs within `radius`.

    The input `fingerprints` must be distinct.
    """
    if not 0 <= radius <= math.log2(cell_size):
        raise ValueError("radius must be from 0 to the binary logarithm of cell_size")
    cells = _partition_into_cells(fingerprints, radius, cell_size)
    shard = pmod(xxhash64("mask", "bits"), lit(cells.count() // _SHARD_SIZE + 1))
    members = cells.select(shard.alias("shard"), "fingerprint")
    sorted_fingerprints = sort_array(collect_set("fingerprint"))

    shards = members.groupBy("shard").agg(sorted_fingerprints.alias("members"))
    trees = materialize(
        shards.mapInArrow(
            _build_trees, "shard long, nodes array<long>, edges array<long>"
        )
    )
    probe_group = pmod(F.hash("fingerprint"), lit(_PROBE_GROUPS))
    probes = members.groupBy("shard", probe_group).agg(
        sorted_fingerprints.alias("probes")
    )
    # If the trees are too large to broadcast, shuffle each one only to the tasks that probe it.
    joined = probes.join(broadcast(trees) if fits_broadcast(trees) else trees, "shard")
    search = partial(_search_trees, radius=radius)
    return joined.select("probes", "nodes", "edges").mapInArrow(
        search, "a long, b long"
    )


def _partition_into_cells(
    fingerprints: DataFrame, radius: int, cell_size: int
) -> DataFrame:
    """Assign fingerprints to cells keyed by (`mask`, `bits`), each of 2 to `cell_size` members."""
    pending = fingerprints.select("fingerprint", lit(0).cast("long").alias("mask"))
    masks, levels = {0}, []
    while True:
        child_masks = {mask: _refine_masks(mask, radius + 1) for mask in masks}
        mask_map = map_from_arrays(
            _long_array_literal(child_masks),
            array(*map(_long_array_literal, child_masks.values())),
        )
        members = pending.select(
            "fingerprint", explode(mask_map[col("mask")]).alias("mask")
        )
        members = members.withColumn("bits", col("fingerprint").bitwiseAND(col("mask")))
        counts = materialize(members.groupBy("mask", "bits").count().where("count > 1"))
        with_counts = materialize(
            skew_join(
                members,
                counts,
                on=["mask", "bits"],
                spread_by="fingerprint",
                how="inner",
            )
        )
        is_oversized = col("count") > cell_size
        levels.append(with_counts.where(~is_oversized))
        if counts.where(is_oversized).isEmpty():
            return reduce(DataFrame.union, levels)
        pending, masks = with_counts.where(is_oversized), set().union(
            *child_masks.values()
        )


def _refine_masks(mask: int, n_blocks: int) -> list[int]:
    """Split the unset bits of `mask` into disjoint blocks and return `mask` extended by each."""
    unset_bits = [1 << bit for bit in range(BITS) if not mask >> bit & 1]
    return [mask | sum(unset_bits[block::n_blocks]) for block in range(n_blocks)]


def _long_array_literal(masks):
    signed = np.array(list(masks), np.uint64).view(np.int64)
    return lit(signed.tolist()).cast("array<long>")


def _build_trees(batches: Batches) -> Batches:
    list_type = pa.list_(pa.int64())
    for batch in batches:
        trees = [BKTree.of(members.values.to_numpy()) for members in batch["members"]]
        nodes = pa.array([tree.nodes for tree in trees], list_type)
        edges = pa.array([tree.edges for tree in trees], list_type)
        yield pa.record_batch({"shard": batch["shard"], "nodes": nodes, "edges": edges})


def _search_trees(batches: Batches, radius: int) -> Batches:
    for batch in batches:
        matches = [np.empty((0, 2), np.int64)]
        for row in zip(*batch.columns):
            probes, nodes, edges = (scalar.values.to_numpy() for scalar in row)
            matches.append(_to_star_edges(BKTree(nodes, edges).within(probes, radius)))
        a, b = _to_star_edges(np.concatenate(matches)).T
        yield pa.record_batch({"a": a, "b": b})


def _to_star_edges(pairs: np.ndarray) -> np.ndarray:
    """Reduce `pairs` to one edge from each fingerprint to the smallest one in its component."""
    vertices, edges = np.unique(pairs, return_inverse=True)
    edges = edges.reshape(-1, 2)
    root = np.arange(len(vertices))
    while len(edges := edges[edges[:, 0] != edges[:, 1]]):
        np.minimum.at(root, edges.max(axis=1), edges.min(axis=1))
        while (root[root] != root).any():
            root = root[root]
        edges = root[edges]
    return np.column_stack([vertices, vertices[root]])[vertices != vertices[root]]
