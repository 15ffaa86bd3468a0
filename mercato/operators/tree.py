"""Walking parent links (the category tree) with iterated joins.

Each round joins every still-walking row to its current node's parent: a broadcast hash join
against the node table. The number of rounds is the depth of the deepest walk (cycles stop the
first time a node repeats), and the loop ends when no row is still walking. Only a row count
crosses to the driver per round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.text import key_join

PATH_SEPARATOR = " > "


def walk_to_root(nodes: DataFrame, name: str, parent: str) -> DataFrame:
    """For each node: ``root_name``, ``depth``, ``path`` (root first, joined by ' > ') and
    ``status`` ('ok' ended at a null parent, 'orphan' at a parent that matches no node, 'cycle'
    revisited a node; root, depth and path are null for cycles).

    ``nodes`` must be small enough to broadcast (a reference table); names are unique as text
    keys, and parents match names as text keys.
    """
    ref = F.broadcast(nodes.select(F.col(name).alias("_n"), F.col(parent).alias("_p")))
    state = nodes.select(
        F.col(name).alias("category_name"),
        F.col(name).alias("_cur"),
        F.array(F.col(name)).alias("_trail"),
        F.lit(None).cast("string").alias("status"),
    )
    done = None
    while True:  # ends by itself: a trail never visits a node twice
        step = key_join(state, ref, [("_cur", "_n")], "left", broadcast_right=True).drop("_n")
        step = key_join(step, ref.select(F.col("_n").alias("_pn")), [("_p", "_pn")], "left", broadcast_right=True)
        step = step.withColumn(
            "status",
            F.when(F.col("_p").isNull(), "ok")
            .when(F.col("_pn").isNull(), "orphan")
            .when(F.array_contains(F.col("_trail"), F.col("_pn")), "cycle"),
        )
        finished = step.filter(F.col("status").isNotNull()).select("category_name", "_cur", "_trail", "status")
        done = finished if done is None else done.unionByName(finished)
        state = step.filter(F.col("status").isNull()).select(
            "category_name", F.col("_pn").alias("_cur"),
            F.concat(F.col("_trail"), F.array(F.col("_pn"))).alias("_trail"), "status")
        if state.isEmpty():
            break
    cyc = F.col("status") == "cycle"
    return done.select(
        "category_name",
        F.when(~cyc, F.col("_cur")).alias("root_name"),
        F.when(~cyc, (F.size("_trail") - 1)).cast("int").alias("depth"),
        F.when(~cyc, F.array_join(F.reverse("_trail"), PATH_SEPARATOR)).alias("path"),
        "status",
    )
