"""Graph algorithms that converge in a logarithmic number of iterations.

Each iteration is checkpointed to shared storage. This truncates the lineage, so losing an executor
costs at most the current iteration. Each checkpoint is deleted once the next is written.
"""

from collections.abc import Hashable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, struct, when
from pyspark.sql.pandas.types import to_arrow_schema

from studymirror.operators.skew import with_group_aggregates
from studymirror.sources.arrow import to_batches
from studymirror.sources.scratch import materialize, passes

# Maximum number of edges that a task holds in memory at a time.
EDGES_PER_CHUNK = 250_000


def resolve_roots(pointers: DataFrame) -> DataFrame:
    """Resolve each ``node`` to its root by pointer jumping along its single ``target``.

    Returns ``node``, ``root`` and ``hops``; the last two are null if the path leads into a cycle.
    Each iteration doubles the distance covered. If an iteration resolves no new nodes, no longer
    chain exists, so all remaining paths lead into cycles.
    """
    is_resolved = col("ended")
    initial_state = lit(1).cast("long").alias("hops"), lit(False).alias("ended")
    with passes() as checkpoint:
        paths = checkpoint(pointers.select("node", "target", *initial_state))
        unresolved_count, previous_count = paths.count(), None
        while unresolved_count not in (0, previous_count):
            paths = checkpoint(_jump_pointers(paths))
            unresolved_count, previous_count = (
                paths.where(~is_resolved).count(),
                unresolved_count,
            )
        root, hops = (when(is_resolved, col(name)) for name in ("target", "hops"))
        return materialize(paths.select("node", root.alias("root"), hops.alias("hops")))


def connected_components(
    edges: DataFrame, links_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Map each non-root node to its root, the smallest node in its connected component.

    ``edges`` has two columns of node names; the result has ``node`` and ``root``. Alternating
    large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and
    Beyond", 2014) turn every component into a star. No step collects a node's adjacency list.
    """
    with passes() as checkpoint:
        contracted = checkpoint(
            _contract_locally(edges.toDF("node", "root"), links_per_chunk)
        )
        while not _is_star_forest(contracted):
            contracted = checkpoint(
                _contract_locally(_small_star(_large_star(contracted)), links_per_chunk)
            )
        return materialize(contracted.distinct())


def _jump_pointers(paths: DataFrame) -> DataFrame:
    """Extend each unresolved path with the path of its target.

    Both join sides are plain scans, so Spark's skew join handling can split a hot target key.
    """
    target_paths = paths.select(
        col("node").alias("target"), struct("target", "hops", "ended").alias("onward")
    )
    extended_paths = (
        paths.where(~col("ended"))
        .join(target_paths, "target", "left")
        .select(
            "node",
            coalesce("onward.target", "target").alias("target"),
            (col("hops") + coalesce("onward.hops", lit(0))).alias("hops"),
            coalesce("onward.ended", lit(True)).alias("ended"),
        )
    )
    return paths.where("ended").unionByName(extended_paths)


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and all its neighbours."""
    symmetric_edges = edges.union(edges.select("root", "node")).toDF(
        "centre", "neighbour"
    )
    stars = with_group_aggregates(
        symmetric_edges, ["centre"], "neighbour", least=F.min("neighbour")
    )
    return stars.where(col("neighbour") > col("centre")).select(
        col("neighbour").alias("node"), least("centre", "least").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    stars = with_group_aggregates(
        edges.distinct(), ["node"], "root", least=F.min("root")
    )
    source = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return stars.select(source.alias("node"), col("least").alias("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a leaf with one root or has only incoming edges."""
    edges_with_loops = edges.union(edges.select("root", "root"))
    nodes = edges_with_loops.groupBy("node").agg(
        (F.min("root") != F.max("root")).alias("undecided")
    )
    return nodes.where("undecided").isEmpty()


def _contract_locally(edges: DataFrame, links_per_chunk: int) -> DataFrame:
    """Contract each chunk of a partition's edges into stars using union-find.

    This reduces the number of iterations without a shuffle.
    """

    def contract_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        edge_iter = (
            edge for batch in batches for edge in zip(*batch.to_pydict().values())
        )
        while chunk := list(islice(edge_iter, links_per_chunk)):
            parents: dict = {}
            for edge in chunk:
                min_root, max_root = sorted(_find_root(parents, node) for node in edge)
                if min_root != max_root:
                    parents[max_root] = min_root
            yield from ((node, _find_root(parents, node)) for node in list(parents))

    arrow_schema = to_arrow_schema(edges.schema)
    return edges.mapInArrow(
        lambda batches: to_batches(contract_chunks(batches), arrow_schema), edges.schema
    )


def _find_root(parents: dict, node: Hashable) -> Hashable:
    while node in parents:
        parent = parents[node]
        parents[node] = parents.get(parent, parent)
        node = parent
    return node
