"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from shelfcast.session import stored


def _replace_with_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each node in `column` with its root, if it has one."""
    lookup = roots.select(col("node").alias(column), col("root").alias("_new"))
    return (
        df.join(lookup, column, "left")
        .withColumn(column, coalesce("_new", column))
        .drop("_new")
    )


def _compress_paths(forest: DataFrame) -> DataFrame:
    """Point every node at the root of its tree by pointer jumping, which halves all paths in each iteration."""
    while not forest.join(
        forest.select(col("node").alias("root")), "root", "left_semi"
    ).isEmpty():
        forest = stored(_replace_with_roots(forest, "root", forest))
    return forest


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Given edges (`a`, `b`), map each non-root `node` to its `root`, the smallest node in its component.

    Each iteration hooks nodes to their smallest neighbour and contracts the resulting trees, so the number of
    iterations is logarithmic. All joins are between materialized tables, where adaptive execution splits skewed keys.
    """
    smaller = least("a", "b")
    larger = greatest("a", "b")
    edges = edges.filter(smaller != larger)
    roots = None
    while roots is None or not edges.isEmpty():
        parents = _compress_paths(
            stored(
                edges.groupBy(larger.alias("node")).agg(F.min(smaller).alias("root"))
            )
        )
        roots = (
            parents
            if roots is None
            else stored(
                _replace_with_roots(roots, "root", parents).unionByName(parents)
            )
        )
        contracted = _replace_with_roots(
            _replace_with_roots(edges, "a", parents), "b", parents
        ).filter(smaller != larger)
        edges = stored(
            contracted.select(smaller.alias("a"), larger.alias("b")).distinct()
        )
    return roots.select("node", "root")
