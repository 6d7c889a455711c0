"""Connected components labelled by their smallest node id, for graphs that are nearly forests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buslake.llm.steps import materialize_step, interim_steps
from buslake.operators.skew import join_with_aggregate


def _hook_and_jump(edges_df: DataFrame) -> DataFrame:
    """Run one iteration of hooking and pointer jumping, flagging changed edges as `moved`.

    A node's parent is its smallest `target`. The node and its other targets are repointed to its
    grandparent, or to its parent if that is a root.
    """
    parents_df = edges_df.groupBy("node").agg(F.min("target").alias("parent"))
    hooked_df = join_with_aggregate(edges_df, parents_df, "node")
    ancestors_df = join_with_aggregate(
        hooked_df, parents_df.toDF("parent", "grandparent"), "parent", "left"
    )
    is_parent = F.col("target") == F.col("parent")
    rewired_df = ancestors_df.select(
        F.when(is_parent, F.col("node")).otherwise(F.col("target")).alias("node"),
        F.coalesce("grandparent", "parent").alias("target"),
        (~is_parent | F.isnotnull("grandparent")).alias("moved"),
    )
    return rewired_df.groupBy("node", "target").agg(F.max("moved").alias("moved"))


def find_connected_components(pairs_df: DataFrame) -> DataFrame:
    """Materialize `(doc_id, label)` for each node in the `(a, b)` pairs connected to a smaller id.

    Edges always point to a smaller node and the edge count never grows. Each iteration merges every
    node's targets and halves every path, until all nodes point directly to their component's
    smallest id.
    """
    edge_cols = F.greatest("a", "b").alias("node"), F.least("a", "b").alias("target")
    with interim_steps(pairs_df.sparkSession) as materialize_interim:
        edges_df = materialize_interim(
            _hook_and_jump(
                materialize_interim(pairs_df.filter("a != b").select(*edge_cols))
            )
        )
        while not edges_df.filter("moved").isEmpty():
            edges_df = materialize_interim(_hook_and_jump(edges_df.drop("moved")))
        return materialize_step(edges_df.drop("moved").toDF("doc_id", "label"))
