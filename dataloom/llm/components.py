"""Connected components of a graph of any size, as joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dataloom.llm.tables import stored


def components(edges: DataFrame, label: str = "components") -> DataFrame:
    """From edges ``a, b`` to ``node, root``: nodes have the same root if edges join them.

    In each round every node takes the neighbour of smallest hash as its new
    name and edges between equal names vanish. The random order makes the
    graph shrink by a constant share each time, also along chains, and a node
    with many edges only meets aggregations and plain joins. The root is one of
    the nodes. Nodes without edges do not appear.
    """
    edges = stored(edges.select("a", "b").where("a != b").distinct(), label)
    names = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("root", F.col("node"))
    while not edges.isEmpty():
        order = lambda c: F.struct(F.xxhash64(c).alias("h"), F.col(c).alias("id"))
        both = edges.union(edges.select("b", "a"))
        hooks = stored(both.groupBy("a").agg(F.min(order("b")).alias("nearest"))
                       .select(F.col("a").alias("root"), F.least(order("a"), "nearest")["id"].alias("name")), label)
        names = stored(names.join(hooks, "root", "left")
                       .select("node", F.coalesce("name", "root").alias("root")), label)
        edges = stored(edges.join(hooks.toDF("a", "a_name"), "a").join(hooks.toDF("b", "b_name"), "b")
                       .select(F.least("a_name", "b_name").alias("a"), F.greatest("a_name", "b_name").alias("b"))
                       .where("a != b").distinct(), label)
    return names
