"""Root finding and connected components for graphs of any size, in a logarithmic number of iterations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct

from hirelens.operators.frames import union_by_name
from hirelens.runtime import ScratchTables


def find_roots(edges: DataFrame, scratch: ScratchTables | None = None) -> DataFrame:
    """Resolve each `node` to its root by following `parent` pointers.

    `edges` must be acyclic, with one row per non-root node and the edge's `length`.
    The result adds each node's `root` and `depth`, and sums `length` along the path. Pointer
    jumping doubles the distance covered in each iteration. The result is stored as the `paths`
    table in `scratch`, so the caller can release it.
    """
    scratch = scratch or ScratchTables()
    initial_paths = edges.select(
        "node", "parent", col("parent").alias("root"), lit(1).alias("depth"), "length"
    )
    paths = scratch.put("paths", initial_paths.withColumn("arrived", lit(False)))
    while not (unresolved := paths.filter(~col("arrived"))).isEmpty():
        ancestors = paths.select(
            col("node").alias("root"),
            struct("root", "depth", "length", "arrived").alias("ahead"),
        )
        extended_paths = unresolved.join(ancestors, "root", "left").select(
            "node",
            "parent",
            coalesce("ahead.root", "root").alias("root"),
            (col("depth") + coalesce("ahead.depth", lit(0))).alias("depth"),
            (col("length") + coalesce("ahead.length", lit(0))).alias("length"),
            coalesce("ahead.arrived", lit(True)).alias("arrived"),
        )
        paths = scratch.put(
            "paths", union_by_name(extended_paths, paths.filter("arrived"))
        )
    return paths.drop("arrived")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` of the undirected edges (`a`, `b`) to its `root`, the smallest node in its component.

    The result is materialized and excludes the roots themselves. Each iteration links every node to its
    smallest lower-valued neighbour and contracts the trees, at least halving the node count every two iterations.
    """
    scratch = ScratchTables()
    edges = scratch.put("edges", _canonicalize_edges(edges))
    null_cols = (
        lit(None).cast(edges.schema["a"].dataType).alias(name)
        for name in ("node", "root")
    )
    components = edges.sparkSession.range(1).select(*null_cols).limit(0)
    while not edges.isEmpty():
        parent_edges = edges.groupBy(col("a").alias("node")).agg(
            F.min("b").alias("parent"), lit(0).alias("length")
        )
        roots = find_roots(parent_edges, scratch).select("node", "root")
        components = scratch.put(
            "merged",
            union_by_name(roots, _replace_with_roots(components, "root", roots)),
        )
        edges = scratch.put(
            "edges",
            _canonicalize_edges(
                _replace_with_roots(_replace_with_roots(edges, "a", roots), "b", roots)
            ),
        )
    scratch.release("edges", "paths")
    return components


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient each edge so that `a` > `b`, and deduplicate."""
    non_loop_edges = edges.filter(col("a") != col("b"))
    return non_loop_edges.select(
        greatest("a", "b").alias("a"), least("a", "b").alias("b")
    ).distinct()


def _replace_with_roots(df: DataFrame, node_col: str, roots: DataFrame) -> DataFrame:
    """Replace each node in `node_col` with its root, leaving unmatched nodes unchanged."""
    root_lookup = roots.select(col("node").alias(node_col), col("root").alias("_root"))
    return (
        df.join(root_lookup, node_col, "left")
        .withColumn(node_col, coalesce("_root", node_col))
        .drop("_root")
    )
