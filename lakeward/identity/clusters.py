"""Cluster records by shared identifiers using connected components."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.functions.columns import alias_expressions, quoted, quote_columns
from lakeward.functions.text import matches_pattern
from lakeward.operators.components import find_component_roots
from lakeward.operators.joins import salted_lookup_join


def nullify_invalid_identifiers(
    df: DataFrame, patterns: Mapping[str, str]
) -> DataFrame:
    """Set malformed identifiers to null so that placeholders do not link unrelated records."""
    return df.withColumns(
        {
            name: F.when(matches_pattern(name, pattern), df[name])
            for name, pattern in patterns.items()
        }
    )


def with_clusters(df: DataFrame, identifier_cols: Sequence[str]) -> DataFrame:
    """Add ``master_id`` (the cluster's minimum id) and ``cluster_size`` (its record count).

    Records are linked transitively by equal, non-null identifiers. The first column is the record
    id. Each record connects only to the minimum id sharing an identifier, so the edge count grows
    linearly with the number of records that share it.
    """
    id_col = quoted(df.columns[0])
    identifiers_df = df.selectExpr(
        f"{id_col} AS id",
        f"posexplode(array({quote_columns(identifier_cols)})) AS (kind, identifier)",
    ).filter("identifier IS NOT NULL")
    shared_df = (
        identifiers_df.groupBy("kind", "identifier")
        .agg(*alias_expressions(lowest="min(id)", holders="count(*)"))
        .filter("holders > 1")
    )
    edges_df = salted_lookup_join(
        identifiers_df, shared_df, ["kind", "identifier"], "inner"
    ).select("id", "lowest")
    roots_df = find_component_roots(edges_df)
    sizes_df = roots_df.groupBy("root").agg(*alias_expressions(size="count(*) + 1"))
    clusters_df = salted_lookup_join(roots_df, sizes_df, ["root"]).unionByName(
        sizes_df.selectExpr("*", "root AS node")
    )
    return df.join(clusters_df, F.expr(f"{id_col} = node"), "left").selectExpr(
        *map(quoted, df.columns),
        f"coalesce(root, {id_col}) AS master_id",
        "coalesce(size, 1) AS cluster_size",
    )
