import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeward.llm.arrays import merge_spans, sliding_reduce
from lakeward.llm.tasks import map_groups
from lakeward.llm.texts import ALPHANUMERIC, NON_WHITESPACE, Words
from tests.llm.corpora import sort_rows, tokenize_words

hypothesis_settings = settings(deadline=None, database=None)


@hypothesis_settings
@given(st.lists(st.none() | st.text() | st.text("aZ_ \n\x00é9@[`{"), min_size=1))
def test_tokenization_matches_regex_reference(texts):
    column = pa.array(["sliced off", *texts], pa.string()).slice(1)
    for rule, pattern in (
        (ALPHANUMERIC, rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"),
        (NON_WHITESPACE, rb"[^\x20\x09-\x0D]+"),
    ):
        words = Words.of(column, rule)
        tokens = [word[:-1] for word in words.spelled.to_arrow().to_pylist()]
        actual = [
            tokens[start:end] for start, end in zip(words.offsets, words.offsets[1:])
        ]
        assert actual == [tokenize_words(text, pattern) for text in texts]


@hypothesis_settings
@given(st.lists(st.integers(0, 9)), st.integers(1, 12))
def test_sliding_minimum(values, width):
    expected = [min(values[i : i + width]) for i in range(len(values) - width + 1)]
    assert sliding_reduce(np.minimum, np.array(values), width).tolist() == expected


def test_merges_adjacent_and_overlapping_spans_within_each_group():
    spans = np.array([(1, 0, 2), (0, 5, 9), (0, 0, 3), (0, 3, 4), (0, 6, 7)]).T
    assert np.array(merge_spans(*spans)).T.tolist() == [[0, 0, 4], [0, 5, 9], [1, 0, 2]]


def test_map_groups_does_not_split_groups_across_batches(spark_at_scale):
    def count_by_key(batch):
        return dict(zip(("key", "size"), np.unique(batch["key"], return_counts=True)))

    df = spark_at_scale.range(100).selectExpr("CAST(sqrt(id) AS bigint) AS key")
    counts_df = map_groups(
        df, "key", count_by_key, "key bigint, size bigint", block_rows=4
    )
    assert sort_rows(counts_df) == [(key, 2 * key + 1) for key in range(10)]
