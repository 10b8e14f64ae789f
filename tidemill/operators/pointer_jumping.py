"""Resolve parent pointers to their roots with parallel pointer jumping (Wyllie, 1979).

Each iteration replaces a node's parent with its grandparent, if it has one. A chain of n nodes
therefore needs log n distributed joins and no sequential traversal.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.operators.joins import lookup
from tidemill.workspace import materialize, stash, working_folder


def jump_to_roots(pointers: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``root`` and the XOR of ``flips`` along the path to it.

    ``pointers`` has one row per ``node``, with its ``parent`` and the ``flips`` flag of that edge.
    A root is a parent without a row. The graph must be acyclic. Other columns are preserved.
    """
    pointers = pointers.withColumn("has_arrived", F.lit(False))
    next_hop = F.struct("parent", "flips", "has_arrived").alias("onward")
    jump_columns = {
        "parent": F.coalesce("onward.parent", "parent"),
        "flips": F.col("flips") != F.col("onward.flips").eqNullSafe(True),
        "has_arrived": F.coalesce("onward.has_arrived", F.lit(True)),
    }
    with working_folder(pointers.sparkSession) as work_dir:
        while not (unresolved := pointers.filter("NOT has_arrived")).isEmpty():
            parents = pointers.select(F.col("node").alias("parent"), next_hop)
            updated = (
                lookup(unresolved, parents, "parent")
                .withColumns(jump_columns)
                .drop("onward")
            )
            pointers = stash(
                pointers.filter("has_arrived").unionByName(updated), work_dir
            )
        return materialize(
            pointers.drop("has_arrived").withColumnRenamed("parent", "root")
        )
