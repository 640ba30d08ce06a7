"""A property graph stored as two tables: typed vertices and typed edges, each with JSON properties.

Vertices are keyed by identifier *and* type, so game 7 and player 7 are distinct vertices.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chronomart.functions.json_text import json_object
from chronomart.operators.merge import union_all
from chronomart.operators.skew import HotKeys, lookup_join

VERTEX_KEY = ("identifier", "type")
SUBJECT_KEY = ("subject_identifier", "subject_type")
OBJECT_KEY = ("object_identifier", "object_type")
EDGE_KEY = (*SUBJECT_KEY, *OBJECT_KEY, "edge_type")


@dataclass(frozen=True)
class VertexSpec:
    """Specification for one vertex type. ``properties`` is the DDL schema of its JSON properties."""

    type: str
    properties: str

    def build(self, df: DataFrame, id_col: str) -> DataFrame:
        """Build one vertex per row, reading each property from the column of the same name."""
        return df.select(
            F.col(id_col).cast("string").alias("identifier"),
            F.lit(self.type).alias("type"),
            _encode_properties(self.properties),
        )

    def read(self, vertices_df: DataFrame) -> DataFrame:
        """Return the vertices of this type, with their properties parsed into typed columns."""
        return _decode_properties(
            vertices_df.filter(F.col("type") == self.type), self.properties
        )


@dataclass(frozen=True)
class EdgeSpec:
    """Specification for edges that connect two vertex types and share a property schema."""

    subject_type: str
    object_type: str
    edge_types: tuple[str, ...]
    properties: str

    def build(self, df: DataFrame, subject_col: str, object_col: str) -> DataFrame:
        """Build one edge per row. Specs with multiple edge types read the type from column ``edge_type``."""
        edge_type = (
            F.lit(self.edge_types[0])
            if len(self.edge_types) == 1
            else F.col("edge_type")
        )
        return df.select(
            F.col(subject_col).cast("string").alias("subject_identifier"),
            F.lit(self.subject_type).alias("subject_type"),
            F.col(object_col).cast("string").alias("object_identifier"),
            F.lit(self.object_type).alias("object_type"),
            edge_type.alias("edge_type"),
            _encode_properties(self.properties),
        )

    def read(self, edges_df: DataFrame) -> DataFrame:
        """Return the edges of this spec's edge types, with their properties parsed into typed columns."""
        return _decode_properties(
            edges_df.filter(F.col("edge_type").isin(*self.edge_types)), self.properties
        )


def as_subjects(vertices_df: DataFrame) -> DataFrame:
    """Rename the vertex key columns to the join key for outgoing edges."""
    return vertices_df.withColumnsRenamed(dict(zip(VERTEX_KEY, SUBJECT_KEY)))


def as_objects(vertices_df: DataFrame) -> DataFrame:
    """Rename the vertex key columns to the join key for incoming edges."""
    return vertices_df.withColumnsRenamed(dict(zip(VERTEX_KEY, OBJECT_KEY)))


def count_vertices(vertices_df: DataFrame) -> DataFrame:
    """Count vertices by type."""
    return vertices_df.groupBy("type").agg(F.count("*").alias("row_count"))


def count_graph_elements(vertices_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Count vertices and edges by type."""
    edge_counts_df = edges_df.groupBy(F.col("edge_type").alias("type")).agg(
        F.count("*").alias("row_count")
    )
    counts_by_element = {"vertex": count_vertices(vertices_df), "edge": edge_counts_df}
    return union_all(
        df.select(F.lit(element).alias("element"), "*")
        for element, df in counts_by_element.items()
    )


def summarize_outgoing(
    vertices_df: DataFrame, edges_df: DataFrame, *aggregates: Column
) -> DataFrame:
    """Return each vertex that has outgoing edges, with ``aggregates`` computed over those edges.

    Edges are aggregated before the join, so a high-degree vertex contributes only one row to it.
    """
    return as_subjects(vertices_df).join(
        edges_df.groupBy(*SUBJECT_KEY).agg(*aggregates), list(SUBJECT_KEY)
    )


def find_dangling_edges(
    vertices_df: DataFrame, edges_df: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Return edges whose object has no matching vertex. ``hot_keys`` identifies objects with high in-degree."""
    return lookup_join(
        edges_df,
        as_objects(vertices_df.select(*VERTEX_KEY)),
        OBJECT_KEY,
        SUBJECT_KEY,
        "left_anti",
        hot=hot_keys,
    )


def _encode_properties(schema_ddl: str) -> Column:
    schema = StructType.fromDDL(schema_ddl)
    typed_cols = [
        F.col(field.name).cast(field.dataType).alias(field.name) for field in schema
    ]
    return json_object(*typed_cols).alias("properties")


def _decode_properties(df: DataFrame, schema_ddl: str) -> DataFrame:
    parsed_df = df.withColumn("_values", F.from_json("properties", schema_ddl))
    return parsed_df.select(*df.columns, "_values.*")
