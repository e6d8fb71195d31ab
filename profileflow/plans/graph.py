"""Connected components of large graphs, and the stored copies that such repeated passes need."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profileflow.session import new_run_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """`df` written once to the cluster's shared folder and read back.

    Later steps read the files instead of computing `df` again, the planner
    knows their true size, and a lost executor loses no finished work.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the undirected `edges` (a, b); component is the smallest node reached.

    Each pass hooks every node to the neighbour that ranks first in a new
    pseudo-random order and contracts the graph, so long chains shrink as fast
    as stars. Nodes met only in loops (a = b) and null ends are left out.
    """
    edges = stored(edges.select("a", "b").where("a != b").distinct(), "edges")
    passes: list[DataFrame] = []
    while not edges.isEmpty():
        rank = lambda c, k=len(passes): F.struct(F.xxhash64(c, F.lit(k)).alias("rank"), F.col(c).alias("to"))
        ends = edges.union(edges.select("b", "a")).toDF("node", "other")
        hooks = ends.groupBy("node").agg(F.min(rank("other")).alias("best"))
        hooks = stored(hooks.select("node", F.least("best", rank("node"))["to"].alias("hook")), "hooks")
        passes.append(hooks)
        edges = edges.join(hooks.toDF("a", "to_a"), "a").join(hooks.toDF("b", "to_b"), "b")
        edges = edges.where("to_a != to_b").select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
        edges = stored(edges.distinct(), "edges")
    if not passes:
        return edges.toDF("node", "component")
    found = passes[0]
    for hooks in passes[1:]:
        found = found.join(hooks.toDF("hook", "next"), "hook", "left").select("node", F.coalesce("next", "hook").alias("hook"))
    found = stored(found, "roots")
    return found.join(found.groupBy("hook").agg(F.min("node").alias("component")), "hook").select("node", "component")
