"""Connected components of a graph with 64-bit node ids.

Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014), which need a number of iterations logarithmic in the component size
and never collect a node's neighbours in one place. Between iterations, each task contracts its
local edges, which eliminates most of the iterations.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.functions.columns import alias_expressions
from lakeward.operators.joins import salted_lookup_join
from lakeward.sources.scratch import written

# Limit how many Arrow batches a task contracts at a time to bound its memory usage.
_BATCHES_PER_CONTRACTION = 200


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the minimum id in its component.

    ``edges`` has two id columns. Edge direction, duplicates and self-loops are ignored.
    """
    directed_edges = edges.toDF("a", "b").selectExpr(
        "CAST(greatest(a, b) AS bigint) AS node", "CAST(least(a, b) AS bigint) AS root"
    )
    directed_edges = _contract_edges(_deduplicate_edges(directed_edges))
    while not _is_star_forest(directed_edges):
        directed_edges = _contract_edges(
            _small_star(written(_large_star(directed_edges)))
        )
    return directed_edges


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return edges.filter("node != root").distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("lowest")
    )
    new_edges = salted_lookup_join(edges, min_neighbours, ["root"]).selectExpr(
        "node", "coalesce(lowest, root) AS root"
    )
    return _deduplicate_edges(new_edges)


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    new_edges = salted_lookup_join(edges, min_neighbours, ["node"]).selectExpr(
        "IF(root = lowest, node, root) AS node", "lowest AS root"
    )
    return _deduplicate_edges(new_edges)


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a root has exactly one and is not itself a root."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, has_root)")
    degrees = endpoints.groupBy("id").agg(
        *alias_expressions(has_root="bool_or(has_root)", degree="count(*)")
    )
    return degrees.filter("has_root AND degree > 1").isEmpty()


def _contract_edges(edges: DataFrame) -> DataFrame:
    # Nested so that it is pickled by value and executors do not need this package installed.
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _BATCHES_PER_CONTRACTION)):
            table = pa.Table.from_batches(chunk)
            ids, endpoints = np.unique(
                [column.to_numpy() for column in table.columns], return_inverse=True
            )
            left, right = endpoints.reshape(2, -1)
            root = np.arange(len(ids))
            while (root[left] != root[right]).any():
                lower, higher = np.sort([root[left], root[right]], axis=0)
                np.minimum.at(root, higher, lower)
                while (root[root] != root).any():
                    root = root[root]
            non_root_mask = ids[root] != ids
            yield pa.record_batch(
                {"node": ids[non_root_mask], "root": ids[root][non_root_mask]}
            )

    # Contraction is partition-local, so give each task as many edges as it can contract at once.
    edges, conf = written(edges), edges.sparkSession.conf
    batch_size = max(int(conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")), 1)
    num_partitions = edges.count() // (_BATCHES_PER_CONTRACTION * batch_size) + 1
    return written(
        edges.coalesce(num_partitions).mapInArrow(
            contract_partition, "node bigint, root bigint"
        )
    )
