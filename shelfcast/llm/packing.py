"""Pack document pieces into as few training sequences as possible, without splitting them.

Pieces are hashed into partitions of bounded size, and each is packed with best-fit decreasing. A
partition whose sequence count equals its lower bound is certified optimal and final. In the other
partitions, sequences that are not full are reshuffled and repacked, and a new packing is accepted
only if it uses fewer sequences. Packing uses only piece lengths, never the tokens.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.bin_packing import best_fit_decreasing, compute_lower_bound
from shelfcast.llm.tokenizing import SEQUENCE_TOKENS
from shelfcast.operators.reshape import union_by_name
from shelfcast.session import materialize_parquet

PIECES_PER_PARTITION = 20_000
REPACK_ROUNDS = 2

_PLACEMENT_SCHEMA = (
    "row bigint, tie_break bigint, length bigint, sequence_id bigint, offset bigint, "
    "partition bigint, certified boolean"
)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    partition_pieces: int = PIECES_PER_PARTITION,
    exchanges: int = REPACK_ROUNDS,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, laying pieces out contiguously from 0.

    ``pieces`` needs ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``. Input columns
    are preserved unless they share a name with an output column. ``certified`` is true if the
    sequence is full or belongs to a partition whose packing is provably optimal.

    Ties in length are broken deterministically by ``doc_id`` and ``piece``, so the packing doesn't
    depend on input partitioning. Duplicate rows and null ids are treated as ordinary pieces, and
    empty input produces an empty result.
    """
    indexed_df = materialize_parquet(
        pieces.drop("sequence_id", "offset", "certified").select(
            F.monotonically_increasing_id().alias("row"),
            F.xxhash64("doc_id", "piece").alias("tie_break"),
            F.col("length").cast("bigint"),
            F.struct("*").alias("piece"),
        )
    )
    # Start with each piece in its own sequence.
    pending_df = indexed_df.drop("piece").withColumns(
        {"sequence_id": -1 - F.col("row"), "offset": F.lit(0)}
    )
    certified_dfs = []
    num_pending = indexed_df.count()
    partition_offset = 0
    partition_key = F.col("tie_break")
    for attempt in range(exchanges + 1):
        num_partitions = 1 + num_pending // partition_pieces
        partition = partition_offset + F.pmod(partition_key, F.lit(num_partitions))
        packed_df = materialize_parquet(
            _repack(pending_df.withColumn("partition", partition), capacity)
        )
        certified_dfs.append(packed_df.filter("certified"))
        pending_df = packed_df.filter(~F.col("certified"))
        num_pending, min_partition, max_partition = pending_df.agg(
            F.count("*"), F.min("partition"), F.max("partition")
        ).first()
        if min_partition == max_partition:
            break
        partition_offset += num_partitions
        partition_key = F.xxhash64("sequence_id", F.lit(attempt))
    placements = union_by_name([*certified_dfs, pending_df]).select(
        "row", "sequence_id", "offset", "certified"
    )
    return indexed_df.join(placements, "row").select(
        "piece.*", "sequence_id", "offset", "certified"
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate the token ``ids`` of packed pieces into one training-ready row per sequence.

    ``doc_ids`` and ``offsets`` list the pieces in order and can be used to build an attention mask.
    A sequence has no more pieces than tokens, so every group is small.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    grouped_df = packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_pieces.alias("all")
    )
    return grouped_df.select(
        "sequence_id",
        "length",
        F.col("all.doc_id").alias("doc_ids"),
        F.col("all.offset").alias("offsets"),
        F.aggregate("all.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
            "ids"
        ),
    )


def _repack(partitioned_df: DataFrame, capacity: int) -> DataFrame:
    def repack_partition(table: pa.Table) -> pa.Table:
        table = table.sort_by([("tie_break", "ascending"), ("row", "ascending")])
        lengths = table["length"].to_numpy()
        partition = table["partition"][0].as_py()
        sequence_ids = table["sequence_id"].to_numpy()
        offsets = table["offset"].to_numpy()
        bins = np.unique(sequence_ids, return_inverse=True)[1]
        new_bins, new_offsets = best_fit_decreasing(lengths, capacity)
        if new_bins.max() < bins.max() or sequence_ids[0] < 0:
            bins = new_bins
            offsets = new_offsets
            sequence_ids = partition << 32 | new_bins
        is_full = np.bincount(bins, lengths)[bins] == capacity
        return pa.table(
            {
                **{
                    name: table[name]
                    for name in ("row", "tie_break", "length", "partition")
                },
                "sequence_id": sequence_ids,
                "offset": offsets,
                "certified": is_full
                | (bins.max() + 1 == compute_lower_bound(lengths, capacity)),
            }
        )

    return partitioned_df.groupBy("partition").applyInArrow(
        repack_partition, _PLACEMENT_SCHEMA
    )
