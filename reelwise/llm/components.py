"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from reelwise.llm import frames
from reelwise.sources.workspace import ScratchTables


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return (vertex, root) for a two-column edge list, where root is the minimum vertex in the component.

    Roots have no row of their own. Vertices may be of any orderable type. Each step aggregates before joining, so no
    task collects an entire neighbourhood. Each iteration is materialized in the shared scratch folder.
    """
    scratch = ScratchTables(edge_list.sparkSession, keep=1)
    oriented = edge_list.select(
        greatest(*edge_list.columns).alias("vertex"),
        least(*edge_list.columns).alias("root"),
    )
    edges = scratch.materialize(
        oriented.filter(col("vertex") != col("root")).distinct(), "edges"
    )
    while not _is_star_forest(edges):
        edges = scratch.materialize(_large_star(_small_star(edges)).distinct(), "edges")
    return edges


def _min_neighbours(edges: DataFrame, key: str) -> DataFrame:
    return edges.groupBy("vertex").agg(F.min("root")).toDF(key, "least")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each vertex and its smaller neighbours to the minimum among them."""
    joined = frames.skew_join(edges, _min_neighbours(edges, "vertex"), "vertex")
    new_vertex = when(col("root") == col("least"), col("vertex")).otherwise(col("root"))
    return joined.select(new_vertex.alias("vertex"), col("least").alias("root"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each vertex's larger neighbours to the minimum of the vertex and its neighbours."""
    joined = frames.skew_join(edges, _min_neighbours(edges, "root"), "root", "left")
    return joined.select("vertex", coalesce("least", "root").alias("root"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every vertex with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        posexplode(array("root", "vertex")).alias("is_larger", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_larger").alias("is_larger"), count("*").alias("degree")
    )
    return not degrees.filter((col("is_larger") == 1) & (col("degree") > 1)).count()
