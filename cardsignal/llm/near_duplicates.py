"""Near-duplicate document detection using MinHash LSH and connected components.

1. Compute every MinHash signature in one pass. Documents with identical shingle sets are
   deduplicated to their smallest id.
2. Bucket documents by band key. Each member is compared only with the bucket's pivot, first by
   signature and then on the full shingle sets. Matches join the pivot's cluster. This linear step
   merges most of each group.
3. Split buckets that still contain several clusters into tiles of bounded size. Each tile compares
   signatures across clusters and verifies the candidate pairs. The bucket's largest cluster is
   never compared with itself, and a tile emits only edges that merge clusters. This preserves
   connectivity without materialising all pairs of a group.
4. Compute connected components over the edges from steps 2 and 3.

Text is read again only for documents in a candidate pair.
"""

from collections.abc import Iterable, Iterator
from functools import partial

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
    count,
    first,
    min_by,
    posexplode,
    struct,
    when,
    xxhash64,
)

from cardsignal.llm.batches import (
    iter_chunks,
    pack_rows,
    iter_sorted_groups,
    unpack_rows,
)
from cardsignal.llm.components import connected_components
from cardsignal.llm.minhash import MINHASH_DTYPE, MinHash
from cardsignal.llm.scratch import Scratch
from cardsignal.llm.skew import hash_salt, explode_salts, join_skewed, count_parts
from cardsignal.operators.joins import BROADCAST_ROWS, broadcast_if_small
from cardsignal.session import cut_lineage

# Approximate number of bucket members per block; a tile pairs two blocks. Does not affect results.
BLOCK_MEMBERS = 512

SIGNATURE_SCHEMA = "doc_id long, n_shingles long, digest binary, signature binary"

# ``partners`` lists the candidate ids to verify a document against within its ``tile``.
CANDIDATE_SCHEMA = "tile long, doc_id long, cluster long, partners array<long>"


def find_near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    ``component_id`` is the smallest id in the connected component, and ``kept`` flags that document.
    Texts are compared without truncation. A null or wordless ``text`` has no shingles and matches
    nothing. A row with a null ``doc_id`` matches nothing, has no component and is kept. Rows with
    the same id are all returned, and count as one document unless they duplicate a document with a
    smaller id. Other columns are ignored. Empty input gives empty output.
    """
    texts = docs.select(col("doc_id").cast("long"), "text")
    with Scratch(docs.sparkSession) as scratch:
        hashed_docs = scratch.keep(
            texts.mapInArrow(partial(_compute_signatures, minhash), SIGNATURE_SCHEMA)
        )
        unique_docs = scratch.keep(
            hashed_docs.filter("digest IS NOT NULL")
            .groupBy("digest")
            .agg(F.min("doc_id").alias("doc_id"), first("signature").alias("signature"))
        )
        signatures = unique_docs.drop("digest")
        members = scratch.keep(_find_shared_buckets(signatures, minhash))

        def find_edges(tile_assignments: DataFrame) -> DataFrame:
            candidates = scratch.keep(
                _find_candidate_pairs(tile_assignments, signatures, minhash)
            )
            return _verify_candidates(candidates, texts, minhash)

        pivot_edges = scratch.keep(find_edges(_assign_pivot_tiles(members)))
        clustered = scratch.keep(
            _with_cluster(members.drop("size", "pivot"), pivot_edges)
        )
        component_edges = connected_components(
            pivot_edges.union(find_edges(_assign_cross_cluster_tiles(clustered))),
            scratch,
        )

        components = _with_cluster(unique_docs, component_edges).select(
            "digest", "cluster"
        )
        component_id = coalesce("cluster", "doc_id")
        return cut_lineage(
            join_skewed(hashed_docs, components, "digest", "left").select(
                "doc_id",
                "n_shingles",
                component_id.alias("component_id"),
                component_id.eqNullSafe(col("doc_id")).alias("kept"),
            )
        )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the rows that ``find_near_duplicate_groups`` flags as ``kept``, with all columns.

    Rows are identified by ``doc_id`` only, so rows with the same id are kept or dropped together.
    """
    duplicate_ids = (
        find_near_duplicate_groups(docs, minhash).filter("NOT kept").select("doc_id")
    )
    return docs.join(broadcast_if_small(duplicate_ids), "doc_id", "left_anti")


def _compute_signatures(
    minhash: MinHash, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute signatures and shingle set digests. ``digest`` is null without an id or shingles."""
    for chunk in iter_chunks(batches):
        shingle_sets = minhash.shingle_sets(chunk["text"])
        signatures = minhash.signatures(
            [s if len(s) else np.zeros(1, np.uint64) for s in shingle_sets]
        )
        digests = [
            (
                xxhash.xxh3_128_digest(shingles)
                if len(shingles) and doc_id.is_valid
                else None
            )
            for doc_id, shingles in zip(chunk["doc_id"], shingle_sets, strict=True)
        ]
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
                "digest": pa.array(digests, pa.binary()),
                "signature": pack_rows(signatures),
            }
        )


def _find_shared_buckets(signatures: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the members of multi-document buckets, with each bucket's ``size`` and ``pivot``.

    The pivot is the member with the smallest hashed id. It most likely belongs to the bucket's
    largest group, and tends to be the same document across bands.
    """
    members = signatures.withColumn("band", explode_salts(minhash.bands)).select(
        "doc_id", "band", minhash.band_key("signature", "band").alias("bucket")
    )
    buckets = members.groupBy("bucket").agg(
        count("*").alias("size"), min_by("doc_id", xxhash64("doc_id")).alias("pivot")
    )
    return join_skewed(members, buckets.filter("size > 1"), "bucket")


def _assign_pivot_tiles(members: DataFrame) -> DataFrame:
    """Assign each document to a tile with the pivot of its largest bucket, one block per tile."""
    largest_bucket = F.max(struct("size", "pivot")).alias("bucket")
    non_pivots = members.filter("doc_id != pivot").groupBy("doc_id").agg(largest_bucket)
    pivot = col("bucket.pivot")
    num_blocks = count_parts("bucket.size", BLOCK_MEMBERS)
    tile_assignments = non_pivots.select(
        xxhash64(pivot, num_blocks, hash_salt(num_blocks, "doc_id", pivot)).alias(
            "tile"
        ),
        posexplode(array(pivot, "doc_id")).alias("side", "doc_id"),
    )
    return tile_assignments.distinct().selectExpr(
        "tile",
        "doc_id",
        "doc_id AS cluster",
        "0 AS band",
        "side = 0 AS asks",
        "side = 1 AS answers",
    )


def _assign_cross_cluster_tiles(clustered: DataFrame) -> DataFrame:
    """Assign tiles so that every cross-cluster pair within a bucket shares a tile.

    Members outside the bucket's largest cluster are hashed into outer blocks, numbered first, and
    those inside it into inner blocks. Every block pair with at least one outer block gets a tile.
    """
    largest_cluster = F.max(struct("count", "cluster"))
    multi_cluster_buckets = (
        clustered.groupBy("bucket", "cluster")
        .count()
        .groupBy("bucket")
        .agg(
            largest_cluster["cluster"].alias("largest"),
            count_parts(largest_cluster["count"], BLOCK_MEMBERS).alias("inner_blocks"),
            count_parts(F.sum("count") - largest_cluster["count"], BLOCK_MEMBERS).alias(
                "outer_blocks"
            ),
        )
        .filter("outer_blocks > 0")
    )
    num_inner = col("inner_blocks")
    num_outer = col("outer_blocks")
    is_inner = col("cluster") == col("largest")
    own_block = when(is_inner, num_outer + hash_salt(num_inner, "doc_id")).otherwise(
        hash_salt(num_outer, "doc_id")
    )
    other_blocks = explode_salts(
        when(is_inner, num_outer).otherwise(num_outer + num_inner)
    )
    return (
        join_skewed(clustered, multi_cluster_buckets, "bucket")
        .select(*clustered.columns, own_block.alias("own"), other_blocks.alias("other"))
        .selectExpr(
            "xxhash64(bucket, least(own, other), greatest(own, other)) AS tile",
            "doc_id",
            "cluster",
            "band",
            "own <= other AS asks",
            "own >= other AS answers",
        )
    )


def _with_cluster(rows: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a ``cluster`` column: the document's parent in ``edges``, or its own id if it has none."""
    joined = rows.join(edges.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.select(*rows.columns, coalesce("parent", "doc_id").alias("cluster"))


def _find_candidate_pairs(
    tile_assignments: DataFrame, signatures: DataFrame, minhash: MinHash
) -> DataFrame:
    """Find cross-cluster pairs with similar signatures within each tile.

    The tile's left side (``asks``) is compared with its right side (``answers``). A pair that also
    shares a band before the tile's ``band`` is skipped, as the earlier band's tile handles it.
    """

    def compare_signatures(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tile in iter_sorted_groups(batches, "tile"):
            doc_ids, clusters, is_left, is_right = (
                tile[name].to_numpy(zero_copy_only=False)
                for name in ("doc_id", "cluster", "asks", "answers")
            )
            signature_matrix = unpack_rows(tile["signature"], MINHASH_DTYPE)
            band = tile["band"][0].as_py()
            pair_mask = is_left[:, None] & is_right & (clusters[:, None] != clusters)
            pair_mask &= ~np.triu(pair_mask.T)
            for row in np.flatnonzero(pair_mask.any(axis=1)):
                cols = np.flatnonzero(pair_mask[row])
                pair_mask[row, cols] = minhash.look_close(
                    signature_matrix[row], signature_matrix[cols], band
                )
            if pair_mask.any():
                rows = np.flatnonzero(pair_mask.any(axis=0) | pair_mask.any(axis=1))
                partners = pa.array(
                    [doc_ids[pair_mask[row]] for row in rows], pa.list_(pa.int64())
                )
                candidate_docs = tile.select(["tile", "doc_id", "cluster"]).take(rows)
                yield candidate_docs.append_column("partners", partners)

    return _repartition_by_tile(
        join_skewed(tile_assignments, signatures, "doc_id")
    ).mapInArrow(compare_signatures, CANDIDATE_SCHEMA)


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Verify candidate pairs on their full shingle sets and return edges between matching clusters.

    Each tile emits a spanning forest. The left (``asks``) member's cluster becomes the ``parent``.
    """

    def verify_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in iter_sorted_groups(batches, "tile"):
            shingle_sets = [
                shingles
                for chunk in iter_chunks([tile])
                for shingles in minhash.shingle_sets(chunk["text"])
            ]
            doc_ids = tile["doc_id"].to_numpy()
            clusters = tile["cluster"].to_numpy()
            roots = clusters.copy()
            for row, partners in enumerate(tile["partners"].to_pylist()):
                for other in (
                    np.flatnonzero(np.isin(doc_ids, partners)) if partners else ()
                ):
                    if roots[row] != roots[other] and minhash.are_linked(
                        shingle_sets[row], shingle_sets[other]
                    ):
                        roots[roots == roots[other]] = roots[row]
            if (is_merged := clusters != roots).any():
                nodes, first_indices = np.unique(clusters[is_merged], return_index=True)
                yield pa.record_batch(
                    {"node": nodes, "parent": roots[is_merged][first_indices]}
                )

    candidate_ids = candidates.select("doc_id").distinct()
    if candidate_ids.count() <= BROADCAST_ROWS:
        texts = texts.join(broadcast(candidate_ids), "doc_id", "left_semi")
    with_text = _repartition_by_tile(join_skewed(candidates, texts, "doc_id"))
    return with_text.mapInArrow(verify_tiles, "node long, parent long")


def _repartition_by_tile(rows: DataFrame) -> DataFrame:
    return rows.repartition("tile").sortWithinPartitions("tile", "doc_id")
