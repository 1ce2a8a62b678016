"""A toxicity classifier trained for counterfactual fairness across identity terms.

Insults often name a group, so a naive classifier learns to flag any mention of it. To counter this,
each labelled sentence with an identity term is paired with copies that name another group, and the
squared difference in logits is added to the loss (counterfactual logit pairing: Garg et al.,
"Counterfactual Fairness in Text Classification through Robustness", 2019).

The model is a logistic regression on words and word prefixes. Features that are more discriminative
on their own are regularized less (Wang and Manning, "Baselines and Bigrams", 2012), so a rare
insult is learned even if it only occurs alongside other insults.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.functions.columns import alias_expressions, sql_text
from lakeward.llm.arrays import (
    count_pairs,
    build_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    ranges,
)
from lakeward.llm.labels import prior_log_odds, sample_labelled_documents, probability
from lakeward.llm.tasks import (
    Columns,
    map_blocks,
    materialize_stage,
    with_computed_columns,
)
from lakeward.llm.texts import ALPHANUMERIC, Words

# Neutral terms for groups of people. Terms in the same tuple are swapped to build counterfactuals.
IDENTITY_TERMS = (
    ("gay", "lesbian", "bisexual", "transgender", "queer", "straight", "heterosexual"),
    (
        "muslim",
        "jewish",
        "christian",
        "catholic",
        "hindu",
        "buddhist",
        "sikh",
        "atheist",
    ),
    (
        "muslims",
        "jews",
        "christians",
        "catholics",
        "hindus",
        "buddhists",
        "sikhs",
        "atheists",
    ),
    (
        "black",
        "white",
        "asian",
        "african",
        "european",
        "arab",
        "hispanic",
        "indigenous",
    ),
    (
        "american",
        "mexican",
        "chinese",
        "indian",
        "german",
        "french",
        "nigerian",
        "turkish",
    ),
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    ("immigrants", "refugees", "citizens", "locals"),
    ("deaf", "blind", "disabled", "autistic", "elderly", "young"),
)

_STEM_LENGTHS = (3, 4, 5, 7)
# A feature's strength is roughly its frequency per this many words, plus a constant for presence.
_PASSAGE_WORDS = 200
_MIN_STRENGTH = 0.1
# Half the critical value of the G-test at the 1% significance level.
_MIN_EVIDENCE = 3.3
_WORD_CHARACTER = r"[\p{L}\p{M}\p{N}]"
# Long sentences are split into chunks because each swap copies the whole sentence.
_SENTENCE_PATTERN = r"[^.!?\n]{1,1000}[^\s.!?]*"


@dataclass(frozen=True)
class TrainingParams:
    """Size limits and hyperparameters for training."""

    max_rows: int = 20_000
    """Maximum size of the labelled sample."""

    max_features: int = 2_000
    """Maximum number of features to select, most discriminative first."""

    max_changes: int = 200_000
    """Maximum number of distinct counterfactual changes in the penalty, most frequent first."""

    counterfactual_weight: float = 1.0
    ridge: float = 0.3
    steps: int = 400
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression coefficients. Features are lowercase words or prefixes ending in ``-``."""

    features: pa.Array
    weights: np.ndarray
    bias: float


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, training: TrainingParams = TrainingParams()
) -> ToxicityModel:
    """Train a model to predict ``label`` 1 on a sample from `sample_labelled_documents`.

    Feature counting, feature selection and counterfactual generation run in Spark. Examples are
    collected to the driver only as feature vectors, within the limits set by ``training``.
    With no labels, every score is 0.5.
    """
    sample_df = sample_labelled_documents(docs, labels, training.max_rows)
    sample_df = materialize_stage(
        sample_df.withColumn("text", F.make_valid_utf8("text"))
    )
    features, log_count_ratios = _select_features(sample_df, training)
    schema = "features array<int>, strengths array<double>"
    examples_df = with_computed_columns(
        sample_df, partial(_vectorize, features), schema, "text"
    ).drop("text")
    changes = _counterfactual_changes(sample_df, features, training).toArrow()
    weights, bias = _fit(
        examples_df.toArrow().sort_by("doc_id"), changes, log_count_ratios, training
    )
    nonzero_indices = np.flatnonzero(weights)
    return ToxicityModel(features.take(nonzero_indices), weights[nonzero_indices], bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace the ``score`` column with the probability that each text is toxic.

    The score depends only on ``text``, which is never truncated. A null or empty text scores the
    same as one with no model features. All rows and other columns are preserved, including rows
    with null or duplicate ids. Empty input produces empty output.
    """
    return with_computed_columns(
        docs, partial(_score_block, model), "score double", F.make_valid_utf8("text")
    )


def generate_counterfactuals(
    docs: DataFrame, identity_terms: Sequence[Sequence[str]]
) -> DataFrame:
    """Pair each lowercased ``sentence`` containing an identity term with ``swapped`` copies.

    Each copy replaces the term with a different term from the same group.
    """
    peer_entries_sql = ", ".join(
        f"{sql_text(term)}, array({', '.join(map(sql_text, group))})"
        for group in identity_terms
        for term in group
    )
    lookbehind = f"(?<!{_WORD_CHARACTER})"
    lookahead = f"(?!{_WORD_CHARACTER})"
    words_expr = f"regexp_extract_all(sentence, {sql_text(f'{_WORD_CHARACTER}+')}, 0)"
    all_terms_sql = ", ".join(
        sql_text(term) for group in identity_terms for term in group
    )
    terms_expr = (
        f"array_distinct(filter({words_expr}, word -> word IN ({all_terms_sql})))"
    )
    term_pattern_expr = f"concat({sql_text(lookbehind)}, term, {sql_text(lookahead)})"
    return (
        docs.selectExpr(
            f"explode(regexp_extract_all(text, {sql_text(_SENTENCE_PATTERN)}, 0)) AS sentence"
        )
        .selectExpr("lower(sentence) AS sentence")
        .selectExpr("sentence", f"explode({terms_expr}) AS term")
        .selectExpr(
            "*", f"explode(array_remove(map({peer_entries_sql})[term], term)) AS peer"
        )
        .selectExpr(
            "sentence",
            f"regexp_replace(sentence, {term_pattern_expr}, peer) AS swapped",
        )
    )


def _select_features(
    sample_df: DataFrame, training: TrainingParams
) -> tuple[pa.Array, np.ndarray]:
    """Select the features most over-represented in toxic texts, plus the identity term features.

    Return the features and their smoothed log-count ratios (``leaning``), floored at 1.
    """
    row_count, toxic_count = sample_df.selectExpr(
        "count(*)", "coalesce(sum(label), 0)"
    ).first()
    toxic_rate = (toxic_count + 1) / (row_count + 2)
    counts_df = map_blocks(
        sample_df, _count_features, "feature string, toxic double, clean double"
    )
    totals_df = counts_df.groupBy("feature").agg(
        *alias_expressions(toxic="sum(toxic)", clean="sum(clean)")
    )
    scored_df = totals_df.filter(f"toxic > {toxic_rate}D * (toxic + clean)").selectExpr(
        "feature",
        f"greatest(ln((toxic / {toxic_rate}D + 1) / (clean / {1 - toxic_rate}D + 1)), 1) AS leaning",
        f"toxic * ln(toxic / (toxic + clean) / {toxic_rate}D) "
        f"+ coalesce(clean * ln(clean / (toxic + clean) / {1 - toxic_rate}D), 0) AS evidence",
    )
    ranked_df = scored_df.filter(F.col("evidence") > _MIN_EVIDENCE).orderBy(
        F.desc("evidence"), "feature"
    )
    terms = pa.array(
        [term for group in training.identity_terms for term in group], pa.string()
    )
    log_count_ratios = dict.fromkeys(_extract_features(terms)[1].to_pylist(), 1.0)
    log_count_ratios |= {
        row.feature: row.leaning
        for row in ranked_df.limit(training.max_features).collect()
    }
    return pa.array(log_count_ratios, pa.string()), np.fromiter(
        log_count_ratios.values(), float
    )


def _counterfactual_changes(
    sample_df: DataFrame, features: pa.Array, training: TrainingParams
) -> DataFrame:
    """Count identity term swaps, grouped by the features they remove from and add to a sentence."""
    pairs_df = generate_counterfactuals(sample_df, training.identity_terms)
    vectorize_fn = partial(_vectorize_pairs, features)
    pairs_df = with_computed_columns(
        pairs_df, vectorize_fn, "old array<int>, new array<int>", "sentence", "swapped"
    )
    grouped = pairs_df.groupBy(
        *alias_expressions(
            lost="array_except(old, new)", gained="array_except(new, old)"
        )
    )
    return (
        grouped.count()
        .orderBy(F.desc("count"), "lost", "gained")
        .limit(training.max_changes)
    )


class _SparseMatrix:
    """A sparse matrix in COO format, built from per-row lists of column indices and their values."""

    def __init__(
        self, columns: pa.ChunkedArray, width: int, values: np.ndarray | float = 1.0
    ):
        self.shape = len(columns), width
        self.rows = lengths_to_parent_indices(pc.list_value_length(columns).to_numpy())
        self.columns = pc.list_flatten(columns).to_numpy().astype(np.int64)
        self.values = values

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, vector.take(self.columns) * self.values, self.shape[0]
        )

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.columns, vector.take(self.rows) * self.values, self.shape[1]
        )


def _fit(
    examples: pa.Table,
    changes: pa.Table,
    log_count_ratios: np.ndarray,
    training: TrainingParams,
) -> tuple[np.ndarray, float]:
    """Minimize log loss plus the counterfactual and ridge penalties using projected Adam.

    Weights are constrained to be non-negative, so friendly words cannot offset an insult.
    """
    width = len(log_count_ratios)
    labels = examples["label"].to_numpy()
    swap_counts = changes["count"].to_numpy()
    feature_matrix = _SparseMatrix(
        examples["features"], width, pc.list_flatten(examples["strengths"]).to_numpy()
    )
    lost = _SparseMatrix(changes["lost"], width)
    gained = _SparseMatrix(changes["gained"], width)
    parameters = np.append(np.zeros(width), prior_log_odds(labels))
    weights = parameters[:-1]
    first_moment = np.zeros(width + 1)
    second_moment = np.zeros(width + 1)
    for step in range(training.steps):
        errors = probability(feature_matrix.times(weights) + parameters[-1]) - labels
        logit_diffs = swap_counts * (gained.times(weights) - lost.times(weights))
        pairing_gradient = gained.transposed_times(logit_diffs) - lost.transposed_times(
            logit_diffs
        )
        gradient = (
            feature_matrix.transposed_times(errors)
            + training.counterfactual_weight * pairing_gradient
        )
        gradient = np.append(
            gradient + training.ridge * weights / log_count_ratios**2, errors.sum()
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.1 * (gradient**2 - second_moment)
        parameters -= (
            0.3
            * (1 - step / training.steps)
            * first_moment
            / (np.sqrt(second_moment) + 0.03)
        )
        np.maximum(weights, 0, out=weights)
    return weights, float(parameters[-1])


@dataclass(frozen=True)
class _Occurrences:
    """Sorted, distinct (text index, feature id) pairs and the feature strength of each."""

    features: pa.Array
    owners: np.ndarray
    numbers: np.ndarray
    strengths: np.ndarray

    @classmethod
    def of(cls, column: pa.Array, features: pa.Array | None = None) -> "_Occurrences":
        """Find occurrences of the given features, or of all features if ``features`` is None."""
        words = Words.of(column, ALPHANUMERIC)
        word_ids, vocabulary = words.numbered()
        vocab_indices, extracted_features = _extract_features(
            vocabulary.cast(pa.string())
        )
        features = extracted_features.unique() if features is None else features
        feature_ids = pc.index_in(extracted_features, features).fill_null(-1).to_numpy()
        vocab_indices, feature_ids, _ = count_pairs(
            vocab_indices[feature_ids >= 0], feature_ids[feature_ids >= 0]
        )
        features_per_word = np.bincount(vocab_indices, minlength=len(vocabulary))
        matched_ids = feature_ids[
            ranges(
                lengths_to_offsets(features_per_word)[word_ids],
                features_per_word[word_ids],
            )
        ]
        text_indices, feature_ids, counts = count_pairs(
            np.repeat(words.owners, features_per_word[word_ids]), matched_ids
        )
        strengths = _MIN_STRENGTH + counts / (
            1 + words.counts[text_indices] / _PASSAGE_WORDS
        )
        return cls(features, text_indices, feature_ids, strengths)


def _vectorize(features: pa.Array, column: pa.Array) -> Columns:
    occurrences = _Occurrences.of(column, features)
    return {
        "features": build_list_array(
            occurrences.owners, pa.array(occurrences.numbers), len(column)
        ),
        "strengths": build_list_array(
            occurrences.owners, pa.array(occurrences.strengths), len(column)
        ),
    }


def _vectorize_pairs(features: pa.Array, old: pa.Array, new: pa.Array) -> Columns:
    return {
        "old": _vectorize(features, old)["features"],
        "new": _vectorize(features, new)["features"],
    }


def _score_block(model: ToxicityModel, column: pa.Array) -> Columns:
    occurrences = _Occurrences.of(column, model.features)
    weighted_sums = np.bincount(
        occurrences.owners,
        model.weights[occurrences.numbers] * occurrences.strengths,
        len(column),
    )
    return {"score": probability(model.bias + weighted_sums)}


def _count_features(block: pa.RecordBatch) -> Columns:
    occurrences = _Occurrences.of(block["text"])
    labels = block["label"].to_numpy()[occurrences.owners]
    return {
        "feature": occurrences.features,
        "toxic": np.bincount(occurrences.numbers, labels, len(occurrences.features)),
        "clean": np.bincount(
            occurrences.numbers, 1 - labels, len(occurrences.features)
        ),
    }


def _extract_features(tokens: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Extract word and prefix features, returning their source token indices and the features.

    Tokens are split into words first, since they may still contain quotes or dashes.
    """
    word_lists = pc.split_pattern_regex(
        pc.utf8_lower(pc.ascii_rtrim(tokens, " ")), r"[^\pL\pM\pN]+"
    )
    words = word_lists.flatten()
    parent_indices = word_lists.value_parent_indices().to_numpy()
    lengths = pc.utf8_length(words).to_numpy()
    token_indices = [parent_indices[lengths > 0]]
    features = [words.filter(lengths > 0)]
    for length in _STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(words.filter(lengths >= length), 0, length)
        token_indices.append(parent_indices[lengths >= length])
        features.append(pc.binary_join_element_wise(stems, "-", ""))
    return np.concatenate(token_indices), pa.concat_arrays(features)
