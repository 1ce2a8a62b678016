"""Approximate foreign key statistics from sketches and samples of the key columns."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.functions.columns import alias_expressions
from lakeward.operators.frames import Tables, materialize_summary
from lakeward.operators.joins import salted_lookup_join
from lakeward.quality.checks import FAIL, PASS
from lakeward.quality.references import ForeignKeyJoinInputs
from lakeward.quality.rules import Rules
from lakeward.sources.scratch import written


def estimate_frequent_keys(
    tables: Tables, rules: Rules, min_share: float = 0.01
) -> DataFrame:
    """Find values, such as catch-all ids, making up at least ``min_share`` of a foreign key column.

    There are no false negatives, and no value below half that share is reported. Counts come from
    a frequent-items sketch, with an error below a tenth of ``min_share`` times the column's size.
    """
    join_inputs = ForeignKeyJoinInputs(tables, rules)
    top_k_expr = (
        f"approx_top_k(value, {math.ceil(2 / min_share)}, {math.ceil(40 / min_share)})"
    )
    frequent_keys = (
        join_inputs.children()
        .filter("value IS NOT NULL")
        .groupBy("reference_no")
        .agg(*alias_expressions(heaviest=top_k_expr, present_count="count(*)"))
        .selectExpr(
            "reference_no", "present_count", "inline(heaviest) AS (key_value, estimate)"
        )
        .filter(f"estimate >= 0.75D * {min_share} * present_count")
    )
    return frequent_keys.join(join_inputs.catalog(), "reference_no").selectExpr(
        "table_name",
        "column_name",
        "key_value",
        "estimate AS count_estimate",
        "present_count",
    )


def estimate_orphan_rates(
    tables: Tables, rules: Rules, tolerance: float = 0.005, seed: int = 0
) -> DataFrame:
    """Estimate each foreign key's orphan rate within ``tolerance`` by sampling child rows uniformly.

    Row and null counts are exact. The sample size depends only on the tolerance: by Hoeffding's
    inequality, a larger error has a probability below one in a million. Smaller tables are used in
    full. Parent tables are scanned without a shuffle unless there are too many sampled keys to
    broadcast.
    """
    sample_size = math.ceil(math.log(2e6) / (2 * tolerance**2))
    join_inputs = ForeignKeyJoinInputs(tables, rules)
    child_df = join_inputs.children()
    child_counts = materialize_summary(
        child_df.groupBy("reference_no").agg(
            *alias_expressions(total="count(*)", nulls="count_if(is_null)")
        )
    )
    sampled_keys = written(
        child_df.withColumn("draw", F.rand(seed))
        .join(F.broadcast(child_counts), "reference_no")
        .filter(f"NOT is_null AND draw * (total - nulls) < {sample_size}")
        .groupBy("reference_no", "parent_no", "value")
        .count()
    )
    matched_keys = salted_lookup_join(
        join_inputs.parents(), sampled_keys, ["parent_no", "value"], "inner"
    ).distinct()
    orphan_shares = (
        sampled_keys.selectExpr("reference_no", "count AS drawn", "0L AS matched")
        .union(matched_keys.selectExpr("reference_no", "0L", "count"))
        .groupBy("reference_no")
        .agg(*alias_expressions(orphan_share="1 - sum(matched) / sum(drawn)"))
    )
    status_expr = (
        f"IF(rate_estimate > {rules.max_orphan_rate}D, '{FAIL}', '{PASS}') AS status"
    )
    return (
        join_inputs.catalog()
        .join(
            child_counts.join(orphan_shares, "reference_no", "left"),
            "reference_no",
            "left",
        )
        .fillna(0)
        .selectExpr(
            "table_name",
            "column_name",
            "total",
            "nulls AS null_count",
            "(nulls + (total - nulls) * orphan_share) / greatest(total, 1) AS rate_estimate",
        )
        .selectExpr("*", status_expr)
    )
