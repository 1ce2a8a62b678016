import os
import random
import time
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeward.llm.bpe import MergeTables, Tokenizer, decode_tokens
from lakeward.llm.queries import bpe_round_trip, build_token_report
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
    sha256,
    read_table_rows,
)

FRAGMENTS = [
    *" \n\t\x1c\x85\xa0'!1aé漢🙂",
    "  ",
    "'s",
    "'ll",
    "'S",
    "the",
    "<|endoftext|>",
]


def report(library_tokenizer, rows):
    for doc_id, text in rows:
        ids = library_tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = library_tokenizer.decode(ids, skip_special_tokens=False)
        yield doc_id, len(ids), sha256(np.array(ids, "<u4").tobytes()), sha256(decoded)


def reference_bpe_encode(text, merges):
    tokens = list(text)
    ranks = {pair: rank for rank, pair in enumerate(merges)}
    while candidates := [
        (ranks[pair], i) for i, pair in enumerate(pairwise(tokens)) if pair in ranks
    ]:
        index = min(candidates)[1]
        tokens[index : index + 2] = ["".join(tokens[index : index + 2])]
    return tokens


@settings(deadline=None, database=None, max_examples=500)
@given(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join))
def test_encode_matches_library_and_round_trips(tokenizer, library_tokenizer, text):
    ids = tokenizer.encode(text)
    assert ids.tolist() == library_tokenizer.encode(text, add_special_tokens=False).ids
    assert tokenizer.decode(pa.array([ids])) == [text]


def test_character_classes_match_library(tokenizer, library_tokenizer):
    # Whether the apostrophe starts a contraction depends on the class of the character before it.
    code_points = [code for code in range(0x40000) if not 0xD800 <= code < 0xE000]
    texts = [
        "".join(f"{chr(code)}'s" for code in code_points[i::64]) for i in range(64)
    ]
    for text, expected in zip(texts, library_tokenizer.encode_batch(texts)):
        assert tokenizer.encode(text).tolist() == expected.ids


@pytest.mark.parametrize("seed", range(20))
def test_backtracking_matches_reference_bpe_on_random_vocabularies(seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 25:
        pair = tuple(rng.choices(tokens, k=2))
        if "".join(pair) not in tokens and len("".join(pair)) < 9:
            merges.append(pair)
            tokens.append("".join(pair))
    tables = MergeTables(merges)
    for _ in range(60):
        text = "".join(rng.choices(tokens, k=rng.randrange(10)))
        assert [tables.tokens[i] for i in tables.encode(text)] == reference_bpe_encode(
            text, merges
        )


def test_long_word_encodes_in_linear_time(tokenizer):
    def time_encode(size):
        start_time = time.process_time()
        tokenizer.encode("ab" * size)
        return time.process_time() - start_time

    assert time_encode(200_000) < 50 * time_encode(20_000)


def test_decode_handles_arbitrary_token_ids(frame, tokenizer, library_tokenizer):
    id_lists = [[15496, 50256, 995], [127], [127, 15496, 229], [60_000, 15496], []]
    df = frame(
        enumerate([*id_lists, None, [None, -1, 15496]]), "n int, input_ids array<int>"
    )
    expected = [
        library_tokenizer.decode(ids, skip_special_tokens=False) for ids in id_lists
    ]
    actual = decode_tokens(df, tokenizer).select("n", "decoded")
    assert sort_rows(actual) == list(enumerate([*expected, "", "Hello"]))


def test_load_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        Tokenizer.load(spark, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


def test_token_report_matches_library_on_edge_cases(spark, library_tokenizer):
    rows = [(1, generate_text(1, 200_000)), (2, "a<|endoftext|> b"), *EDGE_CASE_ROWS]
    actual = build_token_report(documents(spark, rows)).drop("input_ids")
    assert sort_rows(actual) == sort_rows(report(library_tokenizer, rows))


def test_round_trip_matches_library_on_sample_documents(
    spark, sample_tables, library_tokenizer
):
    expected = report(
        library_tokenizer, read_table_rows(sample_tables, "documents", "doc_id", "text")
    )
    assert sort_rows(bpe_round_trip(spark, sample_tables)) == sort_rows(expected)
