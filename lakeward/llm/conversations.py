"""Split conversations of any length into task-sized parts, and aggregate the parts into summaries.

A null or default id can put a large share of all turns in a single conversation. Such a skewed
conversation is sorted across many tasks and is never fully loaded into memory.
"""

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lakeward.llm.tasks import (
    Columns,
    as_columns,
    map_batches,
    iter_rows,
    materialize_stage,
)
from lakeward.operators.joins import salted_lookup_join
from lakeward.operators.numbering import BLOCK, PLACE, range_partition_rows

TURN_OVERHEAD = 32
"""Bytes added to each turn's role and text size, so that empty turns count toward the part size."""

_COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars")
_DIGEST_COLUMNS = ("turns_sha256", "loss_sha256")


def split_conversations(turns: DataFrame, part_bytes: int) -> DataFrame:
    """Return each row's ``conv_id``, ``turn``, ``role`` and ``text`` with its assigned ``part``.

    ``part`` is null for conversations of at most ``part_bytes``. For larger ones, it is the total
    size of the preceding turns divided by ``part_bytes``. Part numbers therefore follow turn order,
    and no part exceeds ``part_bytes`` plus one turn. Turns are ordered by ``turn`` (nulls last),
    then by role and text. A null role or text becomes an empty string, and rows with a null
    ``conv_id`` form one conversation.
    """
    turns = turns.selectExpr(
        "CAST(conv_id AS bigint)",
        "turn",
        "make_valid_utf8(coalesce(role, '')) AS role",
        "make_valid_utf8(coalesce(text, '')) AS text",
    )
    # Wrap the id in a struct to get a null-safe join key.
    sized_turns = turns.selectExpr(
        "*",
        "struct(conv_id) AS owner",
        f"{TURN_OVERHEAD}L + octet_length(role) + octet_length(text) AS size",
    )
    totals = sized_turns.groupBy("owner").agg(F.sum("size").alias("size"))
    oversized_keys = materialize_stage(
        totals.filter(F.col("size") > part_bytes).select("owner")
    )
    null_part = F.lit(None).cast("bigint").alias("part")
    if oversized_keys.isEmpty():
        return turns.select("*", null_part)
    oversized_turns = _with_offsets(
        salted_lookup_join(sized_turns, oversized_keys, ["owner"], "left_semi")
    )
    split_turns = oversized_turns.selectExpr(
        *turns.columns, f"offset DIV {part_bytes} AS part"
    )
    return (
        salted_lookup_join(sized_turns, oversized_keys, ["owner"], "left_anti")
        .select(*turns.columns, null_part)
        .union(split_turns)
    )


def summarize_conversations(parts: DataFrame) -> DataFrame:
    """Compute sizes and SHA-256 digests per conversation from the `decode_conversations` output.

    ``turns_sha256`` hashes every turn's role and text, each followed by a newline, and
    ``loss_sha256`` hashes the trained text. ``tree_id`` is the tree where the conversation starts.

    Text is shuffled only for multi-part conversations. Hashing is sequential, so each of those is
    streamed through a single task, one part at a time.
    """
    transcript_sql = (
        r"array_join(transform(turns, t -> concat(t.role, '\n', t.text, '\n')), '')"
    )
    part_stats = parts.selectExpr("*", f"{transcript_sql} AS spelled").selectExpr(
        "conv_id",
        "CAST(size(turns) AS bigint) AS n_turns",
        "IF(part IS NULL, sha2(spelled, 256), spelled) AS turns_sha256",
        "CAST(length(trained_text) AS bigint) AS loss_chars",
        "IF(part IS NULL, sha2(trained_text, 256), trained_text) AS loss_sha256",
        "CAST(length(formatted) AS bigint) AS formatted_chars",
        "tree_id",
        "part",
    )
    sorted_stats = part_stats.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return map_batches(
        sorted_stats, _merge_parts, part_stats.drop("part").schema.toDDL()
    )


def _with_offsets(turns: DataFrame) -> DataFrame:
    """Add ``offset``, the total ``size`` of the preceding turns in the same conversation.

    The running sum is computed with windows over evenly sized blocks.
    """
    # The partition id breaks ties between identical rows and is stable across task retries.
    sort_keys = ["conv_id", F.asc_nulls_last("turn"), "role", "text", "origin"]
    blocks = range_partition_rows(
        turns.withColumn("origin", F.spark_partition_id()), sort_keys
    )

    def sum_preceding_sizes(window: WindowSpec) -> Column:
        return F.sum("size").over(window) - F.col("size")

    group_keys = [BLOCK, "owner"]
    totals = blocks.groupBy(*group_keys).agg(F.sum("size").alias("size"))
    block_offset = sum_preceding_sizes(Window.partitionBy("owner").orderBy(BLOCK))
    local_offset = sum_preceding_sizes(Window.partitionBy(*group_keys).orderBy(PLACE))
    joined = blocks.join(
        totals.select(*group_keys, block_offset.alias("base")), group_keys
    )
    return joined.withColumn("offset", F.col("base") + local_offset)


def _merge_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    def merge_conversation(parts: Iterator[dict]) -> dict:
        summary = next(parts)
        if summary["part"] is None:
            return summary
        hashers = {
            name: hashlib.sha256(summary[name].encode()) for name in _DIGEST_COLUMNS
        }
        for part in parts:
            summary |= {name: summary[name] + part[name] for name in _COUNT_COLUMNS}
            for name, hasher in hashers.items():
                hasher.update(part[name].encode())
        return summary | {name: hasher.hexdigest() for name, hasher in hashers.items()}

    rows = (
        merge_conversation(parts)
        for _, parts in groupby(iter_rows(batches), itemgetter("conv_id"))
    )
    return map(as_columns, batched(rows, 4096))
