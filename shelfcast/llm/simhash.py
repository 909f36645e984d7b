"""Near-duplicate detection with SimHash (Charikar, 2002) and pivot-based filtering.

Each fingerprint is described by its Hamming distances to a fixed set of pivot fingerprints.
By the triangle inequality, the largest difference between two fingerprints' pivot distances is a
lower bound on their distance. This prunes nearly all pairs; the remaining candidates are verified.

Filtering a whole corpus at once would still be quadratic, so fingerprints are first assigned to
buckets of bounded size, such that any two within the distance threshold share a bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import mix64
from shelfcast.llm.components import find_component_roots
from shelfcast.llm.documents import KEY_TYPE, to_keyed_rows, map_blocks, to_utf8_texts
from shelfcast.operators.joins import lookup_join
from shelfcast.operators.reshape import union_by_name
from shelfcast.session import materialize_parquet

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
MAX_BUCKET_ROWS = 2048

_HASH_SEED = 42
_PIVOTS = mix64(np.arange(1, 25))
_SHINGLE_BATCH_SIZE = 1 << 16
_ROW_BATCH_SIZE = 128


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed 64-bit SimHash: the bits set in over half of the shingles' XXH64 hashes.

    A-Z is lowercased and words are split on ASCII whitespace. A text with too few words is a
    single shingle, and a text without words has fingerprint zero.
    """
    words = text.lower().split()
    shifted_words = (
        islice(words, i, None) for i in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(_HASH_SEED)
    )
    counts, num_shingles = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), ">u8")):
        counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        num_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * counts > num_shingles).tobytes(), "big", signed=True
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    The component id is the smallest ``doc_id`` reachable through fingerprints at most
    ``max_distance`` bits apart. Null and blank texts share fingerprint zero and are matched like
    any others; long texts are not truncated. Duplicate rows fall in the same group. The component
    id is null only if every ``doc_id`` in the group is null. Empty input returns no rows.
    """
    return _assign_canonical_docs(documents, shingle_words, max_distance).select(
        "doc.doc_id", "fingerprint", F.col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group, one with the smallest ``doc_id``, preserving all columns."""
    by_doc = _assign_canonical_docs(documents, shingle_words, max_distance).groupBy(
        "doc"
    )
    by_doc = by_doc.agg(
        F.count("*").alias("copies"), F.expr("any(doc = keeper) AS stays")
    )
    duplicates = materialize_parquet(
        by_doc.filter("copies > 1 OR NOT stays").drop("copies")
    )
    rows = to_keyed_rows(documents)
    canonical_dups = duplicates.filter("stays")
    # The duplicates table grows with the corpus, so never broadcast it.
    result = rows.join(duplicates.hint("merge"), "doc", "left_anti")
    if not canonical_dups.isEmpty():
        result = result.union(
            rows.join(canonical_dups, "doc", "left_semi").dropDuplicates(["doc"])
        )
    return result.select("row.*")


def build_similarity_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    table_rows: int = MAX_BUCKET_ROWS,
) -> DataFrame:
    """Return edges (``left``, ``right``) that transitively connect pairs within ``max_distance``.

    ``fingerprints.fingerprint`` must be distinct. Each partition emits a spanning forest rather
    than all its close pairs. ``table_rows`` sets the target partition size and never changes the
    connected components.
    """
    bucketed = _assign_buckets(fingerprints, max_distance, table_rows)
    num_partitions = max(1, bucketed.count() // table_rows)

    def build_edges(table: pa.Table) -> pa.Table:
        return _build_spanning_forest(
            np.unique(table["fingerprint"].to_numpy()), max_distance
        )

    partitioned = bucketed.select(
        "fingerprint", F.pmod("cell", F.lit(num_partitions)).alias("table")
    )
    return partitioned.groupBy("table").applyInArrow(
        build_edges, "left bigint, right bigint"
    )


def _assign_canonical_docs(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``doc``, ``fingerprint`` and its group's canonical document, ``keeper``."""
    if shingle_words < 1 or max_distance < 0:
        raise ValueError(
            "shingle_words must be positive and max_distance not negative."
        )

    def fingerprint_block(block: pa.RecordBatch) -> dict:
        fingerprints = [
            fingerprint(text, shingle_words) for text in block["text"].to_pylist()
        ]
        return {"doc": block["doc"], "fingerprint": pa.array(fingerprints, pa.int64())}

    schema = f"doc {KEY_TYPE}, fingerprint bigint"
    fingerprints = materialize_parquet(
        map_blocks(to_utf8_texts(documents), fingerprint_block, schema)
    )
    sort_key = F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), "doc")
    distinct = materialize_parquet(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    roots = find_component_roots(build_similarity_edges(distinct, max_distance))
    grouped = distinct.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    grouped = grouped.withColumn("root", F.coalesce("root", "fingerprint"))
    canonical_docs = grouped.groupBy("root").agg(F.min("first")["doc"].alias("keeper"))
    by_fingerprint = lookup_join(grouped, canonical_docs, ["root"]).select(
        "fingerprint", "keeper"
    )
    return lookup_join(fingerprints, by_fingerprint, ["fingerprint"])


def _assign_buckets(
    fingerprints: DataFrame, max_distance: int, max_rows: int
) -> DataFrame:
    """Assign buckets (``cell``) of at most ``max_rows`` so that every close pair shares one.

    The bits that vary in an oversized bucket are split into ``max_distance + 1`` bands. A close
    pair matches on at least one band, so each band value defines a new bucket. With a large group
    of near-duplicates these may still be oversized, and are split again on the remaining bits.
    """
    rows = materialize_parquet(
        fingerprints.select("fingerprint", F.lit(0).cast("bigint").alias("cell"))
    )
    varying_bits = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
    new_bucket = F.xxhash64(
        "cell", "mask", F.col("fingerprint").bitwiseAND(F.col("mask"))
    )
    finalized = []
    while True:
        oversized = materialize_parquet(
            rows.groupBy("cell")
            .agg(F.count("*").alias("size"), varying_bits.alias("varying"))
            .filter(
                (F.col("size") > max_rows) & (F.bit_count("varying") > max_distance)
            )
            .select(
                "cell",
                _split_bit_mask(F.col("varying"), max_distance + 1).alias("masks"),
            )
        )
        if oversized.isEmpty():
            return union_by_name([*finalized, rows])
        finalized.append(rows.join(oversized, "cell", "left_anti"))
        exploded = rows.join(oversized, "cell").withColumn("mask", F.explode("masks"))
        rows = materialize_parquet(
            exploded.select("fingerprint", new_bucket.alias("cell"))
        )


def _split_bit_mask(bits: Column, num_bands: int) -> Column:
    """Distribute the set bits round-robin over an array of ``num_bands`` masks."""
    zero = F.lit(0).cast("bigint")
    powers = F.expr("transform(sequence(0, 63), place -> shiftleft(1L, place))")
    set_bits = F.filter(powers, lambda power: bits.bitwiseAND(power) != 0)

    def build_mask(band: Column) -> Column:
        band_bits = F.filter(set_bits, lambda _, index: index % num_bands == band)
        return F.aggregate(band_bits, zero, lambda acc, bit: acc.bitwiseOR(bit))

    return F.transform(F.sequence(F.lit(0), F.lit(num_bands - 1)), build_mask)


def _build_spanning_forest(fingerprints: np.ndarray, max_distance: int) -> pa.Table:
    """Link each fingerprint to the smallest in its component. Input must be sorted ascending."""
    roots = np.arange(len(fingerprints))
    for left, right in _find_close_pairs(fingerprints.view(np.uint64), max_distance):
        while not np.array_equal(left_root := roots[left], right_root := roots[right]):
            np.minimum.at(
                roots,
                np.maximum(left_root, right_root),
                np.minimum(left_root, right_root),
            )
            while not np.array_equal(roots, grandparents := roots[roots]):
                roots = grandparents
    has_parent = roots != np.arange(len(roots))
    return pa.table(
        {"left": fingerprints[has_parent], "right": fingerprints[roots[has_parent]]}
    )


def _find_close_pairs(
    fingerprints: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indexes of all pairs within ``max_distance``, sweeping along the first pivot."""
    distances = np.bitwise_count(_PIVOTS[:, None] ^ fingerprints).astype(np.int8)
    order = np.argsort(distances[0], kind="stable")
    distances = np.ascontiguousarray(distances[:, order])
    for start in range(0, len(order), _ROW_BATCH_SIZE):
        batch = distances[:, start : start + _ROW_BATCH_SIZE]
        stop = np.searchsorted(distances[0], int(batch[0, -1]) + max_distance, "right")
        lower_bound = np.zeros((batch.shape[1], stop - start), np.int8)
        for batch_dists, candidate_dists in zip(batch, distances[:, start:stop]):
            np.maximum(
                lower_bound,
                np.abs(batch_dists[:, None] - candidate_dists),
                out=lower_bound,
            )
        left, right = np.nonzero(lower_bound <= max_distance)
        left, right = (
            order[start + left[left < right]],
            order[start + right[left < right]],
        )
        verified = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
        )
        yield left[verified], right[verified]
