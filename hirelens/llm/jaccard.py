"""Near-duplicate document detection using an exact Jaccard similarity join on word shingles.

Candidate pairs share prefix signatures (see `prefixes`) and are verified on their full shingle sets,
one tile (batch of documents) at a time. When only groups are needed, candidate pairs that are already
connected can skip verification. The first pass compares each document with a single pivot, which
connects a large group of near-duplicates in linear time. The second pass verifies the candidate pairs
that are still in different components.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from hirelens.errors import InputError
from hirelens.llm.components import (
    propagate_component_min,
    union_components,
    with_roots,
)
from hirelens.llm.frames import (
    broadcast_if_small,
    digest,
    text_or_empty,
    unique_column_name,
)
from hirelens.llm.prefixes import min_shared_signatures, compute_prefix_signatures
from hirelens.llm.shingles import (
    NUM_COUNTERS,
    compute_frequency_classes,
    compute_shingle_sets,
)
from hirelens.llm.tasks import map_texts, iter_slices
from hirelens.llm.terms import to_list_array, to_struct_array
from hirelens.operators.frames import union_by_name
from hirelens.operators.graphs import connected_components
from hirelens.operators.joins import lookup_join
from hirelens.runtime import leaves_only_its_result, materialize

SHINGLE_WIDTH = 5
JACCARD_THRESHOLD = 0.8

# Target text size per cell. A tile holds one or two cells, and each document counts as at least 1/256 of a cell.
CELL_BYTES = 1 << 20

# Documents that share a signature with more than this many others are verified in bulk, not pair by pair.
HOT_SIGNATURE_THRESHOLD = 8

_COLUMN_BATCH_SIZE = 4096


@dataclass(frozen=True)
class _Index:
    """Similarity join index: input `rows` with their signatures, distinct texts as `nodes`, and their `postings`."""

    texts: DataFrame
    rows: DataFrame
    nodes: DataFrame
    postings: DataFrame
    width: int
    threshold: Fraction

    @classmethod
    def of(
        cls,
        documents: DataFrame,
        threshold: float,
        width: int,
        text: str,
        id_column: str,
    ) -> "_Index":
        if not (0 < threshold <= 1 and width >= 1):
            raise InputError(
                "the threshold must lie between 0 and 1, and a shingle needs a word"
            )
        exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
        texts = documents.select(
            col(id_column).alias("doc_id"), text_or_empty(text).alias("text")
        )
        rows = materialize(
            _compute_signatures(texts, width, exact_threshold).withColumn(
                "row", monotonically_increasing_id()
            )
        )
        by_digest = rows.filter(col("size") > 0).groupBy(
            "digest", "bytes", "least_shared"
        )
        nodes = materialize(
            by_digest.agg(
                F.min("row").alias("node"), F.min(_dedup_order_key()).alias("first")
            )
        )
        return cls(
            texts,
            rows,
            nodes,
            _build_shared_postings(rows, nodes),
            width,
            exact_threshold,
        )

    def verify(
        self, assignments: DataFrame, find_edges: Callable[..., pa.Table], schema: str
    ) -> DataFrame:
        """Join each assigned `node` to its text and apply `find_edges` to each `tile`."""
        assignments = materialize(assignments)
        width = self.width
        threshold = self.threshold
        assigned_nodes = materialize(
            self.nodes.join(assignments.select("node").distinct(), "node").select(
                "digest", "node"
            )
        )
        matched_texts = self.texts.select(digest("text").alias("digest"), "text").join(
            broadcast_if_small(assigned_nodes), "digest"
        )
        node_texts = matched_texts.select("node", "text").dropDuplicates(["node"])
        tiles = lookup_join(
            broadcast_if_small(assignments), node_texts, "node", "inner"
        ).groupBy("tile")
        return tiles.applyInArrow(
            lambda tile: find_edges(tile, width, threshold), schema
        )

    def links(self, cell_bytes: int) -> DataFrame:
        """Return the distinct edges between similar nodes as `a`, `b` and `similarity`."""
        assignments = _assign_remaining_tiles(
            self.postings.withColumn("root", col("node")), self.nodes, cell_bytes
        )
        return self.verify(
            assignments, _find_all_edges, "a long, b long, similarity double"
        ).distinct()


@leaves_only_its_result
def similar_pairs(
    documents: DataFrame,
    threshold: float = JACCARD_THRESHOLD,
    width: int = SHINGLE_WIDTH,
    cell_bytes: int = CELL_BYTES,
    text: str = "text",
    id_column: str = "doc_id",
) -> DataFrame:
    """Return one row per similar pair of distinct texts: `doc_id`, `other_id` and `similarity`.

    Exact duplicates are represented by their smallest id; otherwise rows are treated as in `near_duplicate_groups`.
    A group of n near-duplicates produces O(n^2) pairs, so prefer that function when only groups are needed.
    """
    index = _Index.of(documents, threshold, width, text, id_column)
    pairs = index.links(cell_bytes)
    for side in "ab":
        pairs = lookup_join(
            pairs, index.nodes.select("node", "first").toDF(side, f"first_{side}"), side
        )
    return pairs.select(
        least("first_a", "first_b")["doc_id"].alias("doc_id"),
        greatest("first_a", "first_b")["doc_id"].alias("other_id"),
        "similarity",
    )


@leaves_only_its_result
def link_counts(
    documents: DataFrame,
    threshold: float = JACCARD_THRESHOLD,
    width: int = SHINGLE_WIDTH,
    cell_bytes: int = CELL_BYTES,
    text: str = "text",
    id_column: str = "doc_id",
) -> DataFrame:
    """Return `doc_id`, `text_digest` and `n_links` (the number of directly linked rows) for each input row.

    Exact duplicates and repeated rows link to each other and are counted without generating pairs. Null or
    blank texts have no links, other columns are ignored, and empty input returns no rows. As with
    `similar_pairs`, a group of n distinct near-duplicates takes O(n^2) time.
    """
    index = _Index.of(documents, threshold, width, text, id_column)
    row_counts = materialize(
        index.rows.groupBy("digest")
        .count()
        .join(index.nodes.select("digest", "node"), "digest")
    )
    both_directions = array(
        *(
            struct(col(src).alias("node"), col(dst).alias("other"))
            for src, dst in ("ab", "ba")
        )
    )
    directed_edges = index.links(cell_bytes).select(inline(both_directions))
    weighted_edges = lookup_join(
        directed_edges, row_counts.select(col("node").alias("other"), "count"), "other"
    )
    neighbor_counts = weighted_edges.groupBy("node").agg(
        F.sum("count").alias("partners")
    )
    n_links = coalesce("count", lit(1)) - 1 + coalesce("partners", lit(0))
    return lookup_join(
        index.rows, lookup_join(row_counts, neighbor_counts, "node"), "digest"
    ).select("doc_id", col("digest").alias("text_digest"), n_links.alias("n_links"))


@leaves_only_its_result
def near_duplicate_groups(
    documents: DataFrame,
    threshold: float = JACCARD_THRESHOLD,
    width: int = SHINGLE_WIDTH,
    cell_bytes: int = CELL_BYTES,
    text: str = "text",
    id_column: str = "doc_id",
) -> DataFrame:
    """Return `doc_id`, `text_digest`, `n_shingles`, `component_id` and `kept` for each input row.

    Two documents are linked if their shingle sets have a Jaccard similarity of at least `threshold`.
    `component_id` is the smallest id in the connected component. Exactly one row per component is
    kept: the one with that id, with ties broken by the smallest text digest.
    Null or blank texts have no links, and null ids sort last.
    Other columns are ignored, and empty input returns no rows.
    """
    index = _Index.of(documents, threshold, width, text, id_column)
    rows, nodes = index.rows, index.nodes

    def find_edges(assignments: DataFrame) -> DataFrame:
        return index.verify(assignments, _find_spanning_edges, "a long, b long")

    roots = connected_components(
        find_edges(_pivot_tiles(index.postings, nodes, cell_bytes))
    )
    remaining_edges = find_edges(
        _assign_remaining_tiles(
            materialize(with_roots(index.postings, roots)), nodes, cell_bytes
        )
    )
    roots = connected_components(union_by_name(remaining_edges, roots.toDF("a", "b")))

    groups = propagate_component_min(nodes, roots, "first").select("digest", "first")
    representative = coalesce("first", _dedup_order_key())
    return lookup_join(rows, groups, "digest").select(
        "doc_id",
        col("digest").alias("text_digest"),
        col("size").cast("long").alias("n_shingles"),
        representative["doc_id"].alias("component_id"),
        (representative["row"] == col("row")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    threshold: float = JACCARD_THRESHOLD,
    width: int = SHINGLE_WIDTH,
    text: str = "text",
    id_column: str = "doc_id",
) -> DataFrame:
    """Return the rows that `near_duplicate_groups` marks as kept, with their columns unchanged."""
    join_key = unique_column_name(documents, "key")
    groups = near_duplicate_groups(
        documents, threshold, width, text=text, id_column=id_column
    )
    duplicate_keys = materialize(
        groups.groupBy(struct("doc_id", "text_digest").alias(join_key))
        .agg(bool_or("kept").alias("one_stays"), bool_and("kept").alias("all_stay"))
        .filter(~col("all_stay"))
    )
    key_expr = struct(
        col(id_column).alias("doc_id"), digest(text_or_empty(text)).alias("text_digest")
    )
    keyed = documents.withColumn(join_key, key_expr)
    deduplicated = keyed.join(
        broadcast_if_small(duplicate_keys.select(join_key)), join_key, "left_anti"
    )

    # Rows with the same id and text share a join key, so keeping exactly one requires shuffling those rows.
    repeated_keys = duplicate_keys.filter("one_stays").select(join_key)
    if not repeated_keys.isEmpty():
        deduplicated = deduplicated.union(
            keyed.join(
                broadcast_if_small(repeated_keys), join_key, "left_semi"
            ).dropDuplicates([join_key])
        )
    return deduplicated.drop(join_key)


def _dedup_order_key() -> Column:
    """Return a sort key that puts the row to keep first."""
    return struct(col("doc_id").isNull().alias("no_id"), "doc_id", "digest", "row")


def _compute_signatures(texts: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Return each row's `doc_id`, text `digest` and `bytes`, and shingle set `size`, `least_shared` and `prefix`."""
    frequency_classes = texts.sparkSession.sparkContext.broadcast(
        compute_frequency_classes(texts.select("text"), width)
    )

    def compute_batch_signatures(batch: pa.Array) -> pa.StructArray:
        shingle_sets = compute_shingle_sets(batch, width)
        prefixes, size_limits = zip(
            *(
                compute_prefix_signatures(
                    tokens,
                    frequency_classes.value[tokens & (NUM_COUNTERS - 1)],
                    threshold,
                )
                for tokens in shingle_sets
            )
        )
        flat_size_limits = (
            np.concatenate(size_limits)
            .clip(max=np.iinfo(np.int32).max)
            .astype(np.int32)
        )
        return to_struct_array(
            size=np.array([len(tokens) for tokens in shingle_sets], np.int32),
            least_shared=np.array(
                [
                    min_shared_signatures(len(tokens), threshold)
                    for tokens in shingle_sets
                ],
                np.int32,
            ),
            prefix=to_list_array(
                to_struct_array(
                    signature=np.concatenate(prefixes), reach=flat_size_limits
                ),
                np.array([*map(len, prefixes)]),
            ),
        )

    schema = (
        "size int, least_shared int, prefix array<struct<signature:long, reach:int>>"
    )
    signatures = map_texts(compute_batch_signatures, schema, col("text"))
    return texts.select(
        "doc_id",
        digest("text").alias("digest"),
        octet_length("text").alias("bytes"),
        signatures.alias("signed"),
    ).select("doc_id", "digest", "bytes", "signed.*")


def _build_shared_postings(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """Build the inverted index, dropping signatures that occur in only one node (the vast majority)."""
    duplicate_rows = materialize(
        lookup_join(rows, nodes, "digest")
        .filter(col("row") != col("node"))
        .select("row")
    )
    distinct_rows = rows.join(broadcast_if_small(duplicate_rows), "row", "left_anti")
    postings = distinct_rows.select(col("row").alias("node"), "size", inline("prefix"))
    # The frequency counters ensure rare tokens occur in few nodes, so one shuffle is enough for them.
    # Only combined signatures can be hot keys.
    rare = postings.filter(col("signature") >= 0)
    combined = postings.filter(col("signature") < 0)
    node_count = count("*").over(Window.partitionBy("signature"))
    shared_signatures = (
        combined.groupBy("signature")
        .count()
        .filter(col("count") > 1)
        .select("signature")
    )
    return materialize(
        union_by_name(
            rare.withColumn("holders", node_count)
            .filter(col("holders") > 1)
            .drop("holders"),
            lookup_join(combined, shared_signatures, "signature", "left_semi"),
        )
    )


def _pivot_tiles(postings: DataFrame, nodes: DataFrame, cell_bytes: int) -> DataFrame:
    """Assign each node to a tile with its best-matching pivot and other nodes that have the same pivot.

    A signature's pivot is its smallest shingle set. Each node uses the pivot it shares the most signatures with.
    """
    pivots = postings.groupBy("signature").agg(
        F.min(struct("size", "node", "reach")).alias("pivot")
    )
    candidates = lookup_join(postings, pivots, "signature").filter(
        (col("node") != col("pivot.node")) & _may_match("pivot")
    )
    best_pivots = (
        candidates.groupBy("node", col("pivot.node").alias("family"))
        .count()
        .groupBy("node")
        .agg(
            F.max(struct("count", "family"))["family"].alias("family"),
            F.sum("count").alias("count"),
        )
    )
    members = _assign_cells(best_pivots, nodes, cell_bytes)
    # Cells also share nodes along a binary tree, so a `family` can connect even if its pivot matches no member.
    cells = members.groupBy("family", "cell").agg(
        array(F.min("node"), F.max("node")).alias("envoys")
    )
    assignments = union_by_name(
        members.select("family", "cell", "node"),
        cells.select("family", "cell", col("family").alias("node")),
        cells.select(
            "family",
            floor(col("cell") / 2).alias("cell"),
            explode("envoys").alias("node"),
        ),
    )
    return assignments.select(
        xxhash64("family", "cell").alias("tile"), "node"
    ).distinct()


def _assign_remaining_tiles(
    postings: DataFrame, nodes: DataFrame, cell_bytes: int
) -> DataFrame:
    """Assign nodes to tiles so that every candidate pair with different `root`s shares at least one tile.

    Candidates are matched between blocks rather than nodes, with `family` as the blocking key. A block
    is either a connected component or the nodes of small components that share a hot signature.
    """

    def aggregate_bounds(name: str) -> Column:
        size_bounds = F.min("size").alias("size"), F.max("reach").alias("reach")
        return struct(
            *size_bounds, F.min("root").alias("low"), F.max("root").alias("high")
        ).alias(name)

    def may_link(name: str) -> Column:
        return _may_match(name) & (
            (col(name)["low"] != col("root")) | (col(name)["high"] != col("root"))
        )

    signature_stats = postings.groupBy("signature").agg(
        aggregate_bounds("all"), count("*").alias("holders")
    )
    candidate_postings = lookup_join(
        postings,
        signature_stats.filter(col("all.low") != col("all.high")),
        "signature",
        "inner",
    )
    candidate_postings = materialize(
        candidate_postings.filter(may_link("all")).drop("all")
    )

    top_signatures = candidate_postings.groupBy("node", "root").agg(
        F.max(struct("holders", "signature")).alias("busiest"),
        count("*").alias("count"),
    )
    block_by_signature = (col("busiest.holders") > HOT_SIGNATURE_THRESHOLD) & (
        col("members") < HOT_SIGNATURE_THRESHOLD * HOT_SIGNATURE_THRESHOLD
    )
    block_members = lookup_join(
        top_signatures,
        top_signatures.groupBy("root").agg(count("*").alias("members")),
        "root",
    ).select(
        "node",
        "count",
        when(block_by_signature, col("busiest.signature"))
        .otherwise(col("root"))
        .alias("family"),
    )
    cell_postings = materialize(
        lookup_join(
            candidate_postings,
            _assign_cells(block_members, nodes, cell_bytes),
            "node",
            "inner",
        )
    )

    block_bounds = cell_postings.groupBy(
        "signature", struct("family", "cells").alias("partner")
    ).agg(aggregate_bounds("other"))
    block_matches = lookup_join(
        cell_postings, block_bounds, "signature", "inner"
    ).filter(may_link("other"))
    own_cell = struct("family", "cell")
    other_cell = struct("partner.family", col("other_cell").alias("cell"))
    return (
        block_matches.groupBy("node", "least_shared", "family", "cell", "partner")
        .count()
        .filter(col("count") >= col("least_shared"))
        .withColumn("other_cell", explode(sequence(lit(0), col("partner.cells") - 1)))
        .select(
            xxhash64(least(own_cell, other_cell), greatest(own_cell, other_cell)).alias(
                "tile"
            ),
            "node",
        )
    )


def _may_match(other: str) -> Column:
    """Check that a posting and the struct `other` each satisfy the other's set size limit (`reach`)."""
    return (col("size") <= col(other)["reach"]) & (col(other)["size"] <= col("reach"))


def _assign_cells(members: DataFrame, nodes: DataFrame, cell_bytes: int) -> DataFrame:
    """Hash-partition each `family` into a number of `cells` based on its text size, and add each node's `cell`.

    Nodes whose `count` of shared signatures is too low for any match are dropped.
    """
    enriched = members.join(nodes.select("node", "bytes", "least_shared"), "node")
    members = materialize(
        enriched.filter(col("count") >= col("least_shared")).drop("count")
    )
    weight = least(greatest(col("bytes") / cell_bytes, lit(1 / 256)), lit(1))
    cell_counts = members.groupBy("family").agg(ceil(F.sum(weight)).alias("cells"))
    return (
        lookup_join(members, cell_counts, "family")
        .withColumn("cell", pmod(xxhash64("node"), "cells"))
        .drop("bytes")
    )


def _find_all_edges(tile: pa.Table, width: int, threshold: Fraction) -> pa.Table:
    """Return every edge within a tile as `a`, `b` and `similarity`, where `a` < `b`."""
    (left, right, similarity), node_ids = (
        _find_similar_pairs(tile, width, threshold),
        tile["node"].to_numpy(),
    )
    return pa.table(
        {"a": node_ids[left], "b": node_ids[right], "similarity": similarity}
    ).filter(node_ids[left] < node_ids[right])


def _find_spanning_edges(tile: pa.Table, width: int, threshold: Fraction) -> pa.Table:
    """Return a minimal set of edges (`a`, `b`) that preserves a tile's connected components."""
    (left, right, _), node_ids = (
        _find_similar_pairs(tile, width, threshold),
        tile["node"].to_numpy(),
    )
    root_ids = node_ids[union_components(np.arange(len(node_ids)), left, right)]
    return pa.table({"a": node_ids, "b": root_ids}).filter(node_ids != root_ids)


def _find_similar_pairs(
    tile: pa.Table, width: int, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices and similarities of a tile's matching pairs, counting overlaps with a matrix product."""
    shingle_sets = [
        tokens
        for (batch,) in iter_slices(tile["text"].combine_chunks())
        for tokens in compute_shingle_sets(batch, width)
    ]
    sizes = np.array([*map(len, shingle_sets)])
    _, col_indices, doc_freqs = np.unique(
        np.concatenate(shingle_sets), return_inverse=True, return_counts=True
    )
    is_shared = (doc_freqs > 1)[col_indices]
    row_indices = np.repeat(np.arange(len(shingle_sets)), sizes)[is_shared]
    col_indices = (np.cumsum(doc_freqs > 1) - 1)[col_indices[is_shared]]

    overlaps = np.zeros((len(shingle_sets), len(shingle_sets)), np.int64)
    for start in range(0, col_indices.max(initial=-1) + 1, _COLUMN_BATCH_SIZE):
        in_batch = (start <= col_indices) & (col_indices < start + _COLUMN_BATCH_SIZE)
        incidence = np.zeros(
            (len(shingle_sets), col_indices[in_batch].max() - start + 1), np.float32
        )
        incidence[row_indices[in_batch], col_indices[in_batch] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)

    unions = sizes[:, None] + sizes - overlaps
    matches = np.nonzero(
        overlaps * threshold.denominator >= unions * threshold.numerator
    )
    return *matches, overlaps[matches] / unions[matches]
