"""Bulk-synchronous best-fit bin packing of token pieces into sequences.

Each pass range-partitions and sorts the pending pieces together with the gaps (the remaining
capacity of each sequence) by descending size. Assignment then reduces to bracket matching: a gap
opens a bracket and a piece closes the most recent open one, which is the smallest gap that fits it
and was not taken by a longer piece. Nesting depth is a prefix sum within each partition, and only
the partition total is carried to later partitions. Pieces competing for gaps of the same size have
different depths, so ties are resolved by rank. Each gap then shrinks by the size of its assigned
pieces, and unmatched pieces are retried in the next pass.
"""

import logging
import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    desc,
    explode,
    floor,
    greatest,
    lag,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from tillvoice.llm.batches import Batches
from tillvoice.sources.workspace import materialize, materialized

log = logging.getLogger(__name__)

# Values of the `step` column: each row's contribution to the nesting depth.
_GAP, _PIECE = 1, -1


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each row of `pieces` a `sequence_id` and an `offset` based on its `length`.

    No sequence exceeds `capacity`, and its pieces are contiguous from offset 0. Existing
    `sequence_id` and `offset` columns are replaced; all others are preserved. Duplicate rows are
    packed separately. Raises ValueError if a length is null or not between 1 and `capacity`.
    """
    rows = pieces.drop("sequence_id", "offset").select(struct("*").alias("row"))
    rows_with_id = materialize(rows.withColumn("id", monotonically_increasing_id()))
    assignments = _assign_sequence_ids(
        rows_with_id.selectExpr("id", "bigint(row.length) AS size"), capacity
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy(desc("size"), "id")
    offsets = assignments.withColumn(
        "offset", F.sum("size").over(sequence_window) - col("size")
    )
    return rows_with_id.join(offsets, "id").select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated `ids`, `doc_ids` and piece `offsets`."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    return (packed.groupBy("sequence_id").agg(parts)).select(
        "sequence_id",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )


def _assign_sequence_ids(sizes: DataFrame, capacity: int) -> DataFrame:
    """Assign a `sequence_id` to each (`id`, `size`) row."""
    spark = sizes.sparkSession
    state = sizes.withColumns(
        {"step": lit(_PIECE), "sequence_id": lit(None).cast("long")}
    )
    assigned_dfs, num_sequences = [state.limit(0)], 0
    while True:
        piece_counts, gap_counts = _size_histograms(state, capacity)
        if not piece_counts.any():
            return reduce(DataFrame.unionByName, assigned_dfs).drop("step")
        num_new = _min_additional_sequences(piece_counts, gap_counts)
        log.info(
            "%d pieces wait for %d gaps and %d new ones",
            piece_counts.sum(),
            gap_counts.sum(),
            num_new,
        )
        new_gaps = spark.range(num_sequences, num_sequences + num_new).select(
            "id", lit(capacity), lit(_GAP)
        )
        num_sequences += num_new
        gap_counts[capacity] += num_new

        candidates = _build_match_candidates(
            state.select("id", "size", "step").union(new_gaps), piece_counts, gap_counts
        )
        with materialized(_with_sweep_depth(candidates)) as depth_df:
            match_results = materialize(_matched(depth_df))
        assigned_dfs.append(match_results.where("sequence_id IS NOT NULL"))
        state = match_results.where("sequence_id IS NULL")


def _size_histograms(state: DataFrame, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Count pieces and gaps by size, collecting at most 2 * `capacity` counts."""
    size = when(col("size").between(1, capacity), col("size"))
    counts = {
        _PIECE: np.zeros(capacity + 1, np.int64),
        _GAP: np.zeros(capacity + 1, np.int64),
    }
    for step, size, count in state.groupBy("step", size).count().collect():
        if size is None:
            raise ValueError(
                f"{count} pieces have a length that is not from 1 to {capacity}"
            )
        counts[step][size] = count
    return counts[_PIECE], counts[_GAP]


def _reverse_cumsum(counts: np.ndarray) -> np.ndarray:
    return np.cumsum(counts[::-1])[::-1]


def _min_additional_sequences(piece_counts: np.ndarray, gap_counts: np.ndarray) -> int:
    """Return a lower bound on the new sequences needed for pieces at least half the longest size.

    Pieces of a given size or larger must fit the gaps of that size or larger, by both volume and
    count. Shorter pieces do not open sequences yet, as they are better used to fill gaps.
    """
    capacity = len(piece_counts) - 1
    excess_volume = _reverse_cumsum(
        (piece_counts - gap_counts) * np.arange(capacity + 1)
    )
    pieces_at_least = _reverse_cumsum(piece_counts)
    gaps_at_least = _reverse_cumsum(gap_counts)
    sizes = np.flatnonzero(piece_counts)
    lower_bound = 0
    for size in sizes[2 * sizes >= sizes[-1]]:
        excess_count = pieces_at_least[size] - gaps_at_least[size::size].sum()
        lower_bound = max(
            lower_bound,
            excess_volume[size] / capacity,
            excess_count / (capacity // size),
        )
    return math.ceil(lower_bound)


def _build_match_candidates(
    state: DataFrame, piece_counts: np.ndarray, gap_counts: np.ndarray
) -> DataFrame:
    """Return the pieces, plus one copy of each usable gap per piece it is guaranteed to fit.

    Replicating gaps lets short pieces fill a sequence in one pass instead of one pass per piece.
    The replication factor is capped at what all gaps combined need to fit all pieces.
    """
    shortest, longest = np.flatnonzero(piece_counts)[[0, -1]].tolist()
    cumulative_copies = np.cumsum(_reverse_cumsum(gap_counts)[longest::longest])
    max_copies = int(np.searchsorted(cumulative_copies, piece_counts.sum())) + 1
    num_copies = greatest(lit(1), least(lit(max_copies), floor(col("size") / longest)))
    usable_df = state.where(col("size") >= shortest)
    return usable_df.withColumn("offer", explode(sequence(lit(1), num_copies))).drop(
        "offer"
    )


def _with_sweep_depth(candidates: DataFrame) -> DataFrame:
    """Sort `candidates` and add the partition id (`range`) and partition-local nesting `depth`."""

    def append_depth(batches: Batches) -> Batches:
        depth = 0
        for batch in batches:
            steps = batch["step"].to_numpy().astype(np.int64)
            yield batch.append_column("depth", pa.array(depth + np.cumsum(steps)))
            depth += steps.sum()

    sort_keys = [desc("size"), desc("step"), "id"]
    sorted_df = candidates.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    return sorted_df.withColumn("range", spark_partition_id()).mapInArrow(
        append_depth, "id long, size long, step int, range int, depth long"
    )


def _matched(depth_df: DataFrame) -> DataFrame:
    """Return every piece, with a `sequence_id` if it matched a gap, and the remaining gaps."""
    partition_totals = dict(depth_df.groupBy("range").sum("step").collect())
    depth_offsets = np.cumsum(
        [0, *(partition_totals.get(i, 0) for i in range(max(partition_totals)))]
    )
    is_piece = col("step") == _PIECE
    level = lit(depth_offsets)[col("range")] + col("depth") + is_piece.cast("long")
    # Within a level, gaps and pieces alternate, and no two gaps or two pieces have the same size.
    level_window = Window.partitionBy("level").orderBy(desc("size"), desc("step"))
    paired_df = depth_df.withColumn("level", level).withColumns(
        {
            "sequence_id": when(is_piece, lag("id").over(level_window)),
            "taken": when(is_piece, 0).otherwise(
                lead("size", default=0).over(level_window)
            ),
        }
    )
    remaining_size = (F.max("size") - F.sum("taken")).alias("size")
    merged_df = paired_df.groupBy("id", "step").agg(
        remaining_size, F.max("sequence_id").alias("sequence_id")
    )
    return merged_df.where("size > 0")
