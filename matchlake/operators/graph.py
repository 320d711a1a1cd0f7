"""Iterative graph operators: message passing and connected components."""

import itertools

from pyspark.sql import DataFrame, SparkSession

from matchlake.functions.columns import aliased_columns
from matchlake.operators.skew import HotKeys, null_safe_lookup_join
from matchlake.scratch import checkpoint, materialize
from matchlake.session import copy_session, get_shuffle_partitions

_EDGES_PER_PARTITION = 100_000


class Graph:
    """Edges with ``source``, ``target`` and optional weights, partitioned once for many iterations.

    The edges are written to shared storage, partitioned by source and cached, so a lost executor
    costs only a re-read. They are never shuffled again: each iteration shuffles the much smaller
    table of ``node`` values instead. The edges of a hub (high-degree node) are salted across
    many partitions.

    Iterations run in a separate session with adaptive query execution disabled, because it would
    lose the partitioning at every checkpoint. Use the graph as a context manager, build the initial
    node table from :attr:`edges`, and retrieve results with :meth:`export`.
    """

    def __init__(self, edges: DataFrame, sort_by: str | None = None):
        self._owner = edges.sparkSession
        session = copy_session(self._owner)
        self.edges = materialize(edges, session)
        _tune_for_iteration(session, self.edges.count())
        self._hubs = HotKeys(self.edges, ["source"])
        keys = self._hubs.salted_keys
        self._laid_out = (
            self._hubs.scatter(self.edges, by="target")
            .repartition(*keys)
            .sortWithinPartitions(*([sort_by] if sort_by else keys))
            .persist()
        )

    def __enter__(self) -> "Graph":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._laid_out.unpersist()

    def nodes(self, **aggregates: str) -> DataFrame:
        """Return one row per source ``node``, with aggregates over its outgoing edges."""
        return self.edges.groupBy(*aliased_columns(node="source")).agg(
            *aliased_columns(**aggregates)
        )

    def visit(
        self, nodes: DataFrame, where: str = "true", how: str = "inner"
    ) -> DataFrame:
        """Join the edges matching ``where`` to the values of their source nodes.

        With ``how="left"``, nodes without matching edges are included, hubs possibly more than once.
        """
        sources = self._hubs.replicate(nodes.withColumnRenamed("node", "source"))
        return sources.join(self._laid_out.filter(where), self._hubs.salted_keys, how)

    def gather(self, nodes: DataFrame, **messages: str) -> DataFrame:
        """Add one column per message, summed over each node's incoming edges.

        A message is an expression over an edge and its source node. Messages are aggregated
        map-side before the shuffle, so a hub receives one row per task.
        """
        messages_df = self.visit(nodes).select(
            *aliased_columns(node="target", **messages)
        )
        node_values = {name: f"max({name})" for name in nodes.columns if name != "node"}
        message_sums = {name: f"coalesce(sum({name}), 0)" for name in messages}
        combined = messages_df.unionByName(nodes, allowMissingColumns=True)
        return combined.groupBy("node").agg(
            *aliased_columns(**node_values, **message_sums)
        )

    def export(self, df: DataFrame) -> DataFrame:
        """Materialize a result in the original Spark session of the input edges."""
        return materialize(
            df.coalesce(get_shuffle_partitions(df.sparkSession)), self._owner
        )


def _tune_for_iteration(session: SparkSession, num_edges: int) -> None:
    num_partitions = min(
        2 + num_edges // _EDGES_PER_PARTITION, get_shuffle_partitions(session)
    )
    session.conf.set("spark.sql.shuffle.partitions", num_partitions)
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.constraintPropagation.enabled", False)


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component`` (the smallest member) and the component's ``size``.

    ``edges`` has node columns ``a`` and ``b``. Edges are undirected and may contain duplicates.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each node is merged into the node
    with the smallest hash among itself and its neighbours, producing a smaller graph. The graph
    shrinks geometrically, so even a long chain takes a logarithmic number of levels.
    """
    labels_by_level = []
    edges = _simplify_edges(edges)
    for level in itertools.count():
        if edges.isEmpty():
            break
        labels = materialize(
            edges.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (node, choice)")
            .groupBy("node")
            .agg(*aliased_columns(label=f"min_by(choice, xxhash64({level}, choice))"))
        )
        labels_by_level.append(labels)
        edges = _simplify_edges(_relabel(_relabel(edges, "a", labels), "b", labels))

    labelled = nodes.selectExpr("node", "node AS label")
    if labels_by_level:
        # Compose the mappings from the smallest level up, so only the last join involves all nodes.
        final_labels = labels_by_level.pop()
        for labels in reversed(labels_by_level):
            final_labels = _relabel(labels, "label", final_labels)
        labelled = materialize(_relabel(labelled, "label", final_labels))
    components = labelled.groupBy("label").agg(
        *aliased_columns(component="min(node)", size="count(*)")
    )
    return null_safe_lookup_join(labelled, components, ["label"]).drop("label")


def _simplify_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.filter("a <> b").select(
        *aliased_columns(a="least(a, b)", b="greatest(a, b)")
    )
    return checkpoint(canonical_edges.distinct())


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    joined = null_safe_lookup_join(
        df, labels.selectExpr(f"node AS {column}", "label AS _label"), [column]
    )
    other_columns = (name for name in df.columns if name != column)
    return joined.selectExpr(*other_columns, f"coalesce(_label, {column}) AS {column}")
