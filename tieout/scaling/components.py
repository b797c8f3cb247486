"""Connected components by randomised contraction.

The algorithm follows Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.functions.frames import alias_columns
from tieout.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component``, given undirected edges ``(node, neighbour)``.

    Each iteration merges every node into the lowest-hashing node among itself and its neighbours.
    This removes a constant fraction of the nodes regardless of graph shape, so even a long chain
    converges in a logarithmic number of iterations. The component ID is an arbitrary member node.
    """
    mappings = []
    while not mappings or not edges.isEmpty():
        mapping_df = materialize(_find_min_neighbours(edges, seed=len(mappings)))
        edges = materialize(_contract_edges(edges, mapping_df))
        mappings.append(mapping_df)

    components_df = mappings.pop()
    for mapping_df in reversed(mappings):
        resolved_df = components_df.toDF("component", "final")
        components_df = mapping_df.join(resolved_df, "component", "left").select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return components_df


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = ("node", "neighbour")
    ranked_endpoints = [
        F.struct(*alias_columns(rank=F.xxhash64(F.lit(seed), c), name=F.col(c)))
        for c in endpoints
    ]
    return (
        edges.select(
            *alias_columns(
                node=F.explode(F.array(*endpoints)), lower=F.least(*ranked_endpoints)
            )
        )
        .groupBy("node")
        .agg(F.min("lower")["name"].alias("component"))
    )


def _contract_edges(edges: DataFrame, mapping_df: DataFrame) -> DataFrame:
    return (
        edges.join(mapping_df.toDF("node", "one"), "node")
        .join(mapping_df.toDF("neighbour", "other"), "neighbour")
        .filter(F.col("one") != F.col("other"))
        .select(
            *alias_columns(
                node=F.least("one", "other"), neighbour=F.greatest("one", "other")
            )
        )
        .distinct()
    )
