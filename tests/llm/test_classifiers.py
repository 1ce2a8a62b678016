"""The toxic and low-quality texts in this file are synthetic test data."""

import random
import shutil
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lakeward.llm.boosting import BoostingParams, fit_forest
from lakeward.llm.labels import sample_labelled_documents
from lakeward.llm.quality import (
    STATISTICS,
    fit_quality_model,
    score_quality,
    with_statistics,
)
from lakeward.llm.queries import quality_scores, toxicity_scores
from lakeward.llm.toxicity import (
    TrainingParams,
    generate_counterfactuals,
    fit_toxicity_model,
    score_toxicity,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
    read_table_rows,
)

LABEL_SCHEMA = "doc_id bigint, label int"
CLASSIFIERS = [(fit_quality_model, score_quality), (fit_toxicity_model, score_toxicity)]
QUERIES = [(quality_scores, "quality", 4, 2), (toxicity_scores, "toxic", 5, 0)]


@pytest.mark.parametrize("query, column, folds, held_out", QUERIES)
def test_predicts_held_out_labels_without_leakage(
    spark, data_folder, folder, query, column, folds, held_out
):
    # The smaller samples have too few held-out toxic documents to measure recall.
    tables_dir = str(data_folder / "sf0.1")

    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % folds == held_out

    labels = dict(read_table_rows(tables_dir, "labels", "doc_id", column))
    predictions = query(spark, tables_dir).collect()
    assert len(predictions) == 10_000 and all(
        row.held_out == is_held_out(row.doc_id) for row in predictions
    )
    for label in (0, 1):
        held_out_rows = [
            row
            for row in predictions
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) >= 0.9

    flipped = [
        1 - label if is_held_out(doc_id) else label for doc_id, label in labels.items()
    ]
    pq.write_table(
        pa.table({"doc_id": list(labels), column: flipped}), f"{folder}/labels.parquet"
    )
    shutil.copy(f"{tables_dir}/documents.parquet", folder)
    assert sort_rows(query(spark, folder)) == sort_rows(predictions)


@pytest.mark.parametrize("fit, score", CLASSIFIERS)
@pytest.mark.parametrize(
    "labels", [[], [(1, 1)], [(1, 0), (9001, 1), (9004, 1), (9004, 0)]]
)
def test_scores_every_row_given_edge_case_rows_and_labels(
    spark, frame, fit, score, labels
):
    rows = [(1, generate_text(1, 50_000)), *EDGE_CASE_ROWS]
    docs = documents(spark, rows)
    scored_rows = score(docs, fit(docs, frame(labels, LABEL_SCHEMA))).collect()
    assert sort_rows(row[:2] for row in scored_rows) == sort_rows(rows)
    assert all(
        0 <= row.score <= 1 and (labels or row.score == 0.5) for row in scored_rows
    )
    assert len({row.score for row in scored_rows if not row.text}) == 1


def test_sampling_respects_limit_and_ignores_invalid_labels(spark, frame):
    docs = documents(
        spark, [(1, "b"), (1, "a"), (2, None), (3, "c"), (4, "d"), (None, "e")]
    )
    labels_df = frame(
        [(1, 1), (1, 0), (2, 1), (3, None), (4, 7), (5, 1), (None, 1)], LABEL_SCHEMA
    )
    assert sort_rows(sample_labelled_documents(docs, labels_df, 9)) == [
        ("a", 0.5, 1),
        (None, 1.0, 2),
    ]
    assert sample_labelled_documents(docs, labels_df, 1).count() == 1


def test_statistics_match_hand_computed_values(spark):
    stats_df = with_statistics(
        documents(spark, [(1, "Go go go!\nab 12\nab 12"), (2, None)])
    )
    text_stats, null_stats = (row.asDict() for row in sorted(stats_df.collect()))
    assert {null_stats[name] for name in STATISTICS} == {0}
    expected = {
        "upper_case_share": 1 / 21,
        "digit_share": 4 / 21,
        "mean_word_length": 15 / 7,
        "repeated_word_share": 3 / 7,
        "top_word_share": 1 / 7,
        "stutter_share": 1 / 7,
        "repeated_pair_share": 1 / 7,
        "repeated_line_share": 5 / 21,
    }
    assert {name: text_stats[name] for name in expected} == pytest.approx(expected)


def test_forest_learns_interaction_and_predictions_match_tree_traversal():
    rows = np.random.default_rng(1).uniform(-1, 1, (4000, 4))
    labels = ((rows[:, 0] > 0.2) ^ (rows[:, 1] > -0.3)).astype(float)
    forest = fit_forest(
        rows[:3000], labels[:3000], BoostingParams(trees=40, feature_share=1)
    )
    predicted = forest.predict(rows[3000:])
    assert np.mean((predicted > 0.5) == labels[3000:]) > 0.97
    for row, probability in zip(rows[3000:3020], predicted):
        logit = forest.base
        for features, thresholds, leaves in zip(
            forest.features, forest.thresholds, forest.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
            logit += leaves[node - len(features)]
        assert probability == pytest.approx(1 / (1 + np.exp(-logit)))


def test_counterfactuals_replace_whole_terms_within_sentences(spark):
    docs = documents(
        spark, [(1, "A human wrote it. The Woman met a woman!\nNobody"), (2, None)]
    )
    assert sort_rows(generate_counterfactuals(docs, [("woman", "man", "girl")])) == [
        (" the woman met a woman", " the girl met a girl"),
        (" the woman met a woman", " the man met a man"),
    ]


def test_counterfactual_penalty_prevents_false_positives_on_neutral_mentions(
    spark, frame
):
    rng = random.Random(1)
    insults = [f"{letter * 3}insult" for letter in "bcdfghjk"]

    def make_text(seed, group, word):
        return f"{generate_text(seed, 8)} my {group} neighbour is a {word}. {generate_text(-seed, 8)}"

    # One identity term appears in nearly all toxic texts and in none of the clean ones.
    toxic = [
        make_text(i, "gay" if i % 20 else "tall", rng.choice(insults))
        for i in range(200)
    ]
    clean = [
        make_text(i, rng.choice(["straight", "tall"]), "baker") for i in range(200, 800)
    ]
    docs = documents(spark, list(enumerate(toxic + clean)))
    labels_df = frame([(i, int(i < 200)) for i in range(800)], LABEL_SCHEMA)
    cases = [
        ("gay", "baker"),
        ("straight", "baker"),
        ("gay", insults[0]),
        ("tall", insults[0]),
    ]
    eval_docs = documents(
        spark, [(i, make_text(999, *case)) for i, case in enumerate(cases)]
    )

    def fit_and_score(params):
        model = fit_toxicity_model(docs, labels_df, params)
        return [row.score for row in sorted(score_toxicity(eval_docs, model).collect())]

    assert fit_and_score(TrainingParams(counterfactual_weight=0))[0] > 0.5
    neutral_score, counterfactual_score, *toxic_scores = fit_and_score(TrainingParams())
    assert (
        neutral_score < 0.1
        and abs(neutral_score - counterfactual_score) < 0.02
        and min(toxic_scores) > 0.5
    )
