"""Near-duplicate detection for embeddings using random-hyperplane LSH and sorted neighborhoods.

Each pass hashes the vectors with its own random hyperplanes and sorts by signature, which places
similar vectors close together. Each vector is compared with a window of preceding vectors. Buckets
(runs of vectors sharing a signature prefix) larger than the window are compared pairwise in tiles,
so dense clusters lose no edges. Candidates are verified exactly and edges are merged across passes.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    count,
    exists,
    floor,
    forall,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    shiftright,
    size,
    struct,
    to_json,
    transform,
    when,
)

from hirelens.errors import InputError
from hirelens.llm.components import propagate_component_min, union_components
from hirelens.llm.frames import digest
from hirelens.llm.tasks import prepare_workers
from hirelens.llm.terms import to_list_array
from hirelens.operators.frames import union_by_name
from hirelens.operators.graphs import connected_components
from hirelens.operators.joins import lookup_join
from hirelens.operators.ranking import with_row_number
from hirelens.runtime import materialize

COSINE_THRESHOLD = 0.98
WINDOW = 64
MISS_RATE = 1e-4
HASH_BITS = 48

# Number of vectors per segment of the sort order. A tile holds at most two segments.
SEGMENT_SIZE = 1024

_BLOCK_SIZE = 128
_TILE_RESULT_SCHEMA = pa.schema(
    {"kind": pa.string(), "node": pa.int64(), "value": pa.int64()}
)


def plan_passes(
    max_group_size: int, threshold: float, window: int, miss_rate: float
) -> tuple[int, int]:
    """Return the bucket prefix length and the number of passes needed to meet `miss_rate` at `threshold`.

    The prefix is sized so that uniformly distributed vectors form buckets of half a window. The
    probability that a random hyperplane separates two vectors is proportional to the angle between them.
    """
    prefix_bits = min(
        HASH_BITS, max(0, math.ceil(math.log2(2 * max(max_group_size, 1) / window)))
    )
    collision_prob = (1 - math.acos(threshold) / math.pi) ** prefix_bits
    return prefix_bits, (
        1
        if collision_prob == 1
        else math.ceil(math.log(miss_rate) / math.log1p(-collision_prob))
    )


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = COSINE_THRESHOLD,
    window: int = WINDOW,
    miss_rate: float = MISS_RATE,
    segment: int = SEGMENT_SIZE,
    vector: str = "embedding",
    label: str = "label",
    id_column: str = "vec_id",
) -> DataFrame:
    """Cluster near-duplicate vectors, returning `vec_id`, `n_links`, `component_id` and `kept` per input row.

    Two rows match if their labels are equal and their double-precision cosine similarity is at least
    `threshold`. There are no false positives, and each match is missed with probability at most `miss_rate`.
    `component_id` is the minimum id in the connected component, and `kept` is true for rows with that id.

    A row has no matches if its label is null, or its vector is null, empty, all zeros or contains a null
    or non-finite value. Vectors of different lengths never match. Duplicate rows match each other.
    Null ids are ignored when taking the minimum. Other columns are ignored.
    """
    if not (0 < threshold <= 1 and 0 < miss_rate < 1 and 1 <= window <= segment):
        raise InputError(
            "the threshold and miss rate must lie between 0 and 1, and a segment must hold a window"
        )
    prepare_workers()
    values = col(vector).cast("array<double>")
    is_finite = forall(
        values, lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    is_valid = (
        col(label).isNotNull() & is_finite & exists(values, lambda value: value != 0)
    )
    keyed_df = vectors.select(
        col(id_column).alias("vec_id"),
        col(vector).alias("vector"),
        to_json(struct(col(label).alias("l"), size(vector).alias("n"))).alias("space"),
        when(is_valid, digest(to_json(struct(label, vector)))).alias("digest"),
    )
    # Collapse exact duplicates into a single node.
    nodes = materialize(
        keyed_df.dropna(subset="digest")
        .groupBy("digest", "space", "vector")
        .agg(F.min("vec_id").alias("component_id"), count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )
    max_group_size = nodes.groupBy("space").count().agg(F.max("count")).first()[0] or 0
    prefix_bits, num_passes = plan_passes(max_group_size, threshold, window, miss_rate)
    tile_results = materialize(
        _assign_tiles(nodes, prefix_bits, num_passes, window, segment)
        .groupBy("pass", "space", "segment", "distance")
        .applyInArrow(
            lambda tile: _verify_candidates(tile.sort_by("rank"), threshold),
            "kind string, node long, value long",
        )
    )

    def get_results(kind: str, *columns: str) -> DataFrame:
        return (
            tile_results.filter(col("kind") == kind)
            .select("node", "value")
            .toDF(*columns)
        )

    window_edges = union_by_name(
        get_results("stray", "node", "other"), get_results("stray", "other", "node")
    ).distinct()
    window_counts = lookup_join(
        window_edges,
        nodes.select(col("node").alias("other"), col("copies").alias("links")),
        "other",
    )
    degrees = (
        union_by_name(get_results("count", "node", "links"), window_counts)
        .groupBy("node")
        .agg(F.sum("links").alias("links"))
    )
    roots = connected_components(
        union_by_name(get_results("tree", "a", "b"), get_results("stray", "a", "b"))
    )
    components = lookup_join(
        propagate_component_min(nodes.drop("vector", "space"), roots, "component_id"),
        degrees,
        "node",
    )

    component_id = coalesce("component_id", "vec_id")
    return lookup_join(
        keyed_df.select("vec_id", "digest"), components, "digest"
    ).select(
        "vec_id",
        (coalesce("links", lit(0)) + coalesce("copies", lit(1)) - 1).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack equal-length vectors into a matrix, scaling each row by a power of two to avoid overflow when squared."""
    matrix = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _compute_lsh_signatures(vectors: pa.Array, num_passes: int) -> pa.Array:
    """Compute a signature per vector and pass from `HASH_BITS` projection signs, most significant bit first."""
    dims = pc.list_value_length(vectors).to_numpy()
    signatures = np.zeros((len(vectors), num_passes), np.int64)
    for dim in np.unique(dims):
        matrix = _to_scaled_matrix(vectors.filter(dims == dim))
        for pass_index in range(num_passes):
            hyperplanes = np.random.default_rng([pass_index, dim]).standard_normal(
                (dim, HASH_BITS)
            )
            signatures[dims == dim, pass_index] = (matrix @ hyperplanes > 0) @ (
                1 << np.arange(HASH_BITS)[::-1]
            )
    return to_list_array(
        pa.array(signatures.ravel()), np.full(len(vectors), num_passes)
    )


def _assign_tiles(
    nodes: DataFrame, prefix_bits: int, num_passes: int, window: int, segment: int
) -> DataFrame:
    """Assign vectors to tiles, each with its `rank` and the `first` rank to compare it against.

    The tile at `distance` 0 compares its host `segment` with itself and with the next segment. At
    distance d, the host is compared with the segment d + 1 ahead, which is only needed for large buckets.
    """

    def hash_batch(vectors: pa.Array) -> pa.Array:
        return _compute_lsh_signatures(vectors, num_passes)

    hashed = materialize(
        nodes.select(
            "node",
            "space",
            arrow_udf(hash_batch, "array<long>")("vector").alias("hashes"),
        )
    )
    get_bucket = partial(shiftright, numBits=HASH_BITS - prefix_bits)
    exploded = hashed.select(
        "node", "space", posexplode("hashes").alias("pass", "hash")
    )
    ranked = with_row_number(
        exploded, ["pass", "space", "hash", "node"], "rank"
    ).withColumn("run", get_bucket("hash"))
    buckets = ranked.groupBy("pass", "space", "run").agg(
        F.min("rank").alias("run_start"), F.max("rank").alias("run_end")
    )

    def make_tile_key(host: Column, distance: Column) -> Column:
        return struct(host.alias("segment"), distance.alias("distance"))

    first_rank = least("run_start", col("rank") - window)
    segment_id = floor(col("rank") / segment)
    max_distance = greatest(floor(col("run_end") / segment) - segment_id - 1, lit(0))
    host_tiles = transform(
        sequence(lit(0), max_distance),
        lambda distance: make_tile_key(segment_id, distance),
    )
    prev_segments = F.filter(
        sequence(floor(first_rank / segment), segment_id),
        lambda host: (host >= 0) & (host < segment_id),
    )
    probe_tiles = transform(
        prev_segments, lambda host: make_tile_key(host, segment_id - host - 1)
    )
    assignments = lookup_join(ranked, buckets, ["pass", "space", "run"]).select(
        "node",
        "pass",
        "space",
        "rank",
        first_rank.alias("first"),
        inline(concat(host_tiles, probe_tiles)),
    )
    payload = nodes.join(hashed, "node").select(
        "node",
        "vector",
        "copies",
        transform("hashes", lambda signature: get_bucket(signature)).alias("runs"),
    )
    return lookup_join(
        assignments.withColumn("is_host", segment_id == col("segment")), payload, "node"
    )


def _verify_candidates(tile: pa.Table, threshold: float) -> pa.Table:
    """Verify a tile's candidate pairs and summarize the matches without emitting every pair in a bucket.

    An edge is counted in the first pass where its endpoints share a bucket: in a `count` of matching rows
    per endpoint, and in a spanning `tree`. Edges found only by the window are emitted as `stray` rows.
    """
    node_ids, rank, first_rank, row_counts, is_host = (
        tile[name].to_numpy() for name in ("node", "rank", "first", "copies", "is_host")
    )
    matrix = _to_scaled_matrix(tile["vector"])
    norms = np.linalg.norm(matrix, axis=1)
    buckets = pc.list_flatten(tile["runs"]).to_numpy().reshape(len(tile), -1)
    num_host_rows = np.count_nonzero(is_host)

    degrees = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    results = []
    for start in range(
        num_host_rows if tile["distance"][0].as_py() else 0, len(tile), _BLOCK_SIZE
    ):
        block = slice(start, start + _BLOCK_SIZE)
        preceding = slice(
            np.searchsorted(rank, first_rank[block].min()),
            min(block.stop, num_host_rows),
        )
        similarities = (
            matrix[block]
            @ matrix[preceding].T
            / np.outer(norms[block], norms[preceding])
        )
        is_candidate = (first_rank[block, None] <= rank[preceding]) & (
            rank[preceding] < rank[block, None]
        )
        left, right = np.nonzero(is_candidate & (similarities >= threshold))
        left = left + block.start
        right = right + preceding.start

        same_bucket = buckets[left] == buckets[right]
        is_window_only = ~same_bucket.any(axis=1)
        results.append(
            ("stray", node_ids[left[is_window_only]], node_ids[right[is_window_only]])
        )
        is_first_collision = ~is_window_only & (
            same_bucket.argmax(axis=1) == tile["pass"][0].as_py()
        )
        left = left[is_first_collision]
        right = right[is_first_collision]
        np.add.at(degrees, left, row_counts[right])
        np.add.at(degrees, right, row_counts[left])
        roots = union_components(roots, left, right)

    is_child = roots != np.arange(len(tile))
    results += [
        ("count", node_ids[degrees > 0], degrees[degrees > 0]),
        ("tree", node_ids[is_child], node_ids[roots[is_child]]),
    ]
    kinds, nodes, values = zip(*results)
    columns = [
        np.repeat(kinds, list(map(len, nodes))),
        np.concatenate(nodes),
        np.concatenate(values),
    ]
    return pa.table(columns, schema=_TILE_RESULT_SCHEMA)
