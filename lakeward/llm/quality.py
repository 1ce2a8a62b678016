"""Document quality classification using boosted trees over dictionary-free text statistics."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lakeward.llm.arrays import count_pairs, group_maxima, lengths_to_parent_indices
from lakeward.llm.boosting import BoostingParams, Forest, fit_forest
from lakeward.llm.labels import sample_labelled_documents
from lakeward.llm.tasks import Columns, with_computed_columns
from lakeward.llm.texts import NON_WHITESPACE, Texts, Words

# Each class yields one feature: the fraction of the text's bytes that belong to it.
_BYTE_CLASSES = {
    "lower_case": bytes(range(ord("a"), ord("z") + 1)),
    "upper_case": bytes(range(ord("A"), ord("Z") + 1)),
    "digit": b"0123456789",
    "space": b" \t",
    "line_break": b"\n",
    "full_stop": b".",
    "pause": b",;:",
    "exclamation": b"!?",
    "bracket": b"()[]{}<>\"'",
    "symbol": b"#$%&*+-/=@\\^_`|~",
    "beyond_ascii": bytes(range(128, 256)),
}

STATISTICS = (
    *(f"{byte_class}_share" for byte_class in _BYTE_CLASSES),
    "log_bytes",
    "byte_entropy",
    "log_words",
    "mean_word_length",
    "log_longest_word",
    "repeated_word_share",
    "top_word_share",
    "stutter_share",
    "repeated_pair_share",
    "log_longest_line",
    "repeated_line_share",
)


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add the `STATISTICS` of each full text as doubles. All are 0 for null or empty text."""
    schema = ", ".join(f"{name} double" for name in STATISTICS)
    return with_computed_columns(docs, _compute_statistics, schema, "text")


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 30_000,
    settings: BoostingParams = BoostingParams(),
) -> Forest:
    """Train a binary classifier on up to ``max_rows`` rows from `sample_labelled_documents`.

    A ``label`` of 1 is the positive class. Features are computed on the executors and collected to
    the driver, without the text, to fit the trees.
    """
    sample = with_statistics(sample_labelled_documents(docs, labels, max_rows))
    table = sample.drop("text").toArrow().sort_by("doc_id")
    features = np.column_stack([table[name].to_numpy() for name in STATISTICS])
    return fit_forest(features, table["label"].to_numpy(), settings)


def score_quality(docs: DataFrame, model: Forest) -> DataFrame:
    """Add or overwrite ``score``, the probability that a document is of good quality.

    The score depends only on ``text``, which is never truncated. Null text is treated as empty.
    All rows and other columns are preserved, including rows with null or duplicate IDs. Empty
    input yields empty output.
    """
    return with_computed_columns(
        docs, partial(_score_block, model), "score double", "text"
    )


def _score_block(model: Forest, column: pa.Array) -> Columns:
    statistics = _compute_statistics(column)
    return {
        "score": model.predict(
            np.column_stack([statistics[name] for name in STATISTICS])
        )
    }


def _compute_statistics(column: pa.Array) -> Columns:
    texts = Texts.of(column)
    words = Words.of(column, NON_WHITESPACE)
    return _byte_statistics(texts) | _word_statistics(words) | _line_statistics(texts)


def _byte_statistics(texts: Texts) -> dict[str, np.ndarray]:
    bin_indices = np.repeat(256 * np.arange(len(texts)), texts.lengths) + texts.data
    counts = np.bincount(bin_indices, minlength=256 * len(texts)).reshape(-1, 256)
    byte_probs = _share(counts, texts.lengths[:, None])
    return {
        **{
            f"{byte_class}_share": _share(
                counts[:, list(values)].sum(axis=1), texts.lengths
            )
            for byte_class, values in _BYTE_CLASSES.items()
        },
        "log_bytes": np.log1p(texts.lengths),
        "byte_entropy": (
            byte_probs * np.log2(1 / np.where(counts > 0, byte_probs, 1))
        ).sum(axis=1),
    }


def _word_statistics(words: Words) -> dict[str, np.ndarray]:
    counts = words.counts
    doc_indices = words.owners
    lengths = words.spelled.lengths - 1
    word_ids, vocabulary = words.numbered()
    sum_by_doc = partial(np.bincount, minlength=len(counts))
    term_docs, _, term_freqs = count_pairs(doc_indices, word_ids)
    bigram_starts = np.flatnonzero(doc_indices[1:] == doc_indices[:-1])
    first = word_ids[bigram_starts]
    second = word_ids[bigram_starts + 1]
    bigram_docs, _, bigram_freqs = count_pairs(
        doc_indices[bigram_starts], first * len(vocabulary) + second
    )
    return {
        "log_words": np.log1p(counts),
        "mean_word_length": _share(sum_by_doc(doc_indices, lengths), counts),
        "log_longest_word": np.log1p(group_maxima(doc_indices, lengths, len(counts))),
        "repeated_word_share": _share(sum_by_doc(term_docs, term_freqs - 1), counts),
        "top_word_share": _share(
            group_maxima(term_docs, term_freqs - 1, len(counts)), counts
        ),
        "stutter_share": _share(
            sum_by_doc(doc_indices[bigram_starts], first == second), counts
        ),
        "repeated_pair_share": _share(
            sum_by_doc(bigram_docs, bigram_freqs - 1), counts
        ),
    }


def _line_statistics(texts: Texts) -> dict[str, np.ndarray]:
    lines_by_doc = pc.split_pattern(texts.to_arrow(), b"\n")
    lines = lines_by_doc.flatten().dictionary_encode()
    doc_indices = lengths_to_parent_indices(
        pc.list_value_length(lines_by_doc).to_numpy()
    )
    doc_indices, line_ids, line_freqs = count_pairs(
        doc_indices, lines.indices.to_numpy()
    )
    lengths = pc.binary_length(lines.dictionary).to_numpy()[line_ids]
    duplicate_bytes = np.bincount(doc_indices, lengths * (line_freqs - 1), len(texts))
    return {
        "log_longest_line": np.log1p(group_maxima(doc_indices, lengths, len(texts))),
        "repeated_line_share": _share(duplicate_bytes, texts.lengths),
    }


def _share(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
