"""SimHash near-duplicate detection, using pivot distance tables to prune candidate pairs.

By the triangle inequality, two fingerprints within Hamming distance ``d`` differ by at most ``d``
in their distance to any pivot. Each task computes a table of pivot distances, prunes pairs that
exceed this bound for any pivot, and computes the exact distance for the few remaining candidates.

Pivot distances concentrate around 32, so they are too skewed to use as a partition key. The data
is partitioned by banding instead: when the bits are split into ``d + 1`` bands, fingerprints within
distance ``d`` match on at least one band and share its *cell* (hash bucket). Oversized cells are
split recursively on the unused bits. This preserves every matching pair and bounds the work per
cell regardless of the number of near duplicates.
"""

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lakeward.functions.columns import alias_expressions
from lakeward.llm.arrays import changes, lengths_to_parent_indices, ranges
from lakeward.llm.documents import DOCUMENT_KEY, key_columns, select_distinct_documents
from lakeward.llm.tasks import (
    Columns,
    map_groups,
    materialize_stage,
    with_computed_columns,
)
from lakeward.llm.texts import NON_WHITESPACE, Words
from lakeward.operators.components import find_component_roots
from lakeward.operators.frames import union_all
from lakeward.operators.joins import salted_lookup_join

SEED = 42

PIVOTS = np.frombuffer(hashlib.shake_128(b"pivots").digest(8 * 32), "<u8")
"""Reference fingerprints. The choice does not affect results, but random pivots prune best."""

_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)
_ALL_BITS = -1
_ROWS_PER_TABLE = 8192


def with_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add a 64-bit SimHash ``fingerprint``, the bitwise majority of the shingles' XXH64 hashes.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. Repeated shingles count each time.
    A text shorter than ``shingle_words`` words forms a single shingle, and a null or blank text
    has fingerprint 0. Tied bits are set to 0.
    """
    fingerprint_fn = partial(_compute_fingerprints, shingle_words=shingle_words)
    return with_computed_columns(
        docs, fingerprint_fn, "fingerprint bigint", "text", block_size=1 << 18
    )


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2, max_cell: int = 512
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every input row.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is
    the lowest id in the connected component, or null if all its ids are null. Sharing an id does
    not connect two rows. Null and blank texts are matched like any others, and long texts are not
    truncated. Duplicate rows get the same result, and empty input produces empty output.
    Only ``doc_id`` and ``text`` are read.
    """
    components_df = _assign_components(docs, shingle_words, max_distance, max_cell)
    return components_df.selectExpr(
        "doc_id", "fingerprint", "first.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2, max_cell: int = 512
) -> DataFrame:
    """Keep exactly one row, with all its columns, per component of `group_near_duplicates`.

    The row with the lowest id is kept, nulls last, with ties broken by the hash of the text.
    Among rows with the same id and text, an arbitrary one is kept.
    """
    components_df = _assign_components(docs, shingle_words, max_distance, max_cell)
    return select_distinct_documents(docs, components_df.select("first.*"))


def find_near_duplicate_pairs(
    fingerprints_df: DataFrame, max_distance: int = 2, max_cell: int = 512
) -> DataFrame:
    """Return all (``left``, ``right``) pairs of distinct fingerprints within ``max_distance``.

    A pair may appear more than once. Cells with more than ``max_cell`` rows are split further,
    which does not affect the set of pairs.
    """
    pending_df = fingerprints_df.selectExpr(
        "fingerprint", f"CAST({_ALL_BITS} AS bigint) AS free"
    )
    masks, completed_dfs = {_ALL_BITS}, []
    while True:
        child_masks = {mask: _remaining_bit_masks(mask, max_distance) for mask in masks}
        masks = {child for children in child_masks.values() for child in children}
        mask_lookup = F.map_from_arrays(
            F.lit(list(child_masks)), F.lit(list(child_masks.values()))
        )
        child_masks_col = mask_lookup.cast("map<bigint, array<bigint>>")[F.col("free")]
        banded_df = pending_df.withColumn("free", F.explode(child_masks_col))
        cells_df = materialize_stage(
            banded_df.withColumn("cell", F.expr("xxhash64(free, fingerprint & ~free)"))
        )
        sizes_df = cells_df.groupBy("cell").agg(
            *alias_expressions(size="count(*)", bits="min(bit_count(free))")
        )
        oversized_df = materialize_stage(
            sizes_df.filter(f"size > {max_cell} AND bits > {max_distance}").select(
                "cell"
            )
        )
        if oversized_df.isEmpty():
            break
        completed_dfs.append(
            salted_lookup_join(cells_df, oversized_df, ["cell"], "left_anti")
        )
        pending_df = salted_lookup_join(cells_df, oversized_df, ["cell"], "left_semi")
    cells_df = union_all([*completed_dfs, cells_df]).drop("free")
    search_fn = partial(_search_cells, max_distance=max_distance)
    return map_groups(
        cells_df, "cell", search_fn, "left bigint, right bigint", _ROWS_PER_TABLE
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, max_cell: int
) -> DataFrame:
    """Return each row's id and fingerprint, with the key and id of its component's ``first`` row."""
    keyed_df = docs.select("doc_id", "text", *key_columns())
    hashed_df = materialize_stage(
        with_fingerprints(keyed_df, shingle_words).drop("text")
    )
    candidates_df = hashed_df.selectExpr(
        "fingerprint", "struct(id, tag, doc_id) AS first"
    )

    def select_first(df: DataFrame, group_key: str) -> DataFrame:
        return df.groupBy(group_key).agg(*alias_expressions(first="min(first)"))

    edges_df = find_near_duplicate_pairs(
        hashed_df.select("fingerprint").distinct(), max_distance, max_cell
    )
    nodes_expr = "explode(array(node, root)) AS fingerprint"
    membership_df = (
        find_component_roots(edges_df).selectExpr(nodes_expr, "root").distinct()
    )
    first_by_root_df = select_first(
        select_first(candidates_df, "fingerprint").join(membership_df, "fingerprint"),
        "root",
    )
    propagated_df = salted_lookup_join(
        membership_df, first_by_root_df, ["root"]
    ).select(*candidates_df.columns)
    return salted_lookup_join(
        hashed_df.drop(*DOCUMENT_KEY),
        select_first(candidates_df.union(propagated_df), "fingerprint"),
        ["fingerprint"],
    )


def _remaining_bit_masks(free_mask: int, max_distance: int) -> list[int]:
    """Split the free bits into ``max_distance + 1`` bands and return the mask left by each band."""
    bits = np.left_shift(1, np.arange(64, dtype=np.int64))
    bands = np.array_split(bits[bits & free_mask != 0], max_distance + 1)
    return [free_mask & ~int(np.bitwise_or.reduce(band)) for band in bands]


def _search_cells(block: pa.RecordBatch, max_distance: int) -> Columns:
    fingerprints = block["fingerprint"].to_numpy().view(np.uint64)
    pivot_distances = np.bitwise_count(fingerprints[:, None] ^ PIVOTS).astype(np.int8)

    # Sort by cell and distance to the first pivot so each row's candidates directly follow it.
    sort_keys = (
        np.cumsum(changes(block["cell"].to_numpy())) * 256 + pivot_distances[:, 0]
    )
    order = np.argsort(sort_keys)
    sort_keys = sort_keys[order]
    pivot_distances = pivot_distances[order]
    fingerprints = fingerprints[order]
    window_ends = np.searchsorted(sort_keys, sort_keys + max_distance, "right")

    matches = [np.empty((2, 0), np.uint64)]
    rows = np.arange(len(order))
    offset = 1
    while len(rows := rows[rows + offset < window_ends[rows]]):
        candidates = rows[
            np.abs(pivot_distances[rows] - pivot_distances[rows + offset]).max(axis=1)
            <= max_distance
        ]
        pairs = fingerprints[np.stack([candidates, candidates + offset])]
        distances = np.bitwise_count(pairs[0] ^ pairs[1])
        matches.append(pairs[:, (0 < distances) & (distances <= max_distance)])
        offset += 1
    left, right = np.hstack(matches).view(np.int64)
    return {"left": left, "right": right}


def _compute_fingerprints(column: pa.Array, shingle_words: int) -> Columns:
    words = Words.of(column, NON_WHITESPACE)
    shingle_counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    text_indices = lengths_to_parent_indices(shingle_counts)
    starts = ranges(words.offsets[:-1], shingle_counts)
    ends = np.minimum(starts + shingle_words, words.offsets[1:][text_indices])
    tokens = words.spelled
    shingles = tokens.slices(tokens.offsets[starts], tokens.offsets[ends] - 1)
    hashes = np.array([xxh64_intdigest(shingle, SEED) for shingle in shingles], "<u8")

    # Counting the values of each hash byte takes an eighth of the work of counting each bit.
    bit_counts = [
        np.bincount(
            text_indices * 256 + byte, minlength=256 * len(shingle_counts)
        ).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    bits = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return {
        "fingerprint": np.packbits(bits, axis=1, bitorder="little").view("<i8").ravel()
    }
