"""Tests that evaluate model predictions on held-out data."""

import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from lakeward.analytics import models
from lakeward.analytics.queries import SCORE_FROM
from lakeward.hospital.tables import SCHEMAS, open_hospital_tables
from lakeward.identity.matching import match_patients
from lakeward.identity.queries import match_duplicate_patients
from lakeward.operators.versions import newest_rows
from tests.comparison import collect_sorted_rows


@pytest.fixture
def tables(spark, larger_tables):
    return open_hospital_tables(spark, larger_tables).load()


def modify_scored_rows(df, date_column, **overrides):
    is_scored = F.col(date_column) >= SCORE_FROM.isoformat()
    updated_columns = {
        c: F.when(is_scored, F.expr(expr)).otherwise(F.col(c))
        for c, expr in overrides.items()
    }
    return newest_rows(df).withColumns(updated_columns)


def test_no_show_model_meets_auc_and_calibration_targets_without_label_leakage(tables):
    scored = models.predict_no_show_probabilities(tables, SCORE_FROM).toArrow()
    labeled = scored.drop_null().to_pandas()
    positives = labeled.no_show.sum()
    negatives = (~labeled.no_show).sum()
    rank_sum = labeled.probability.rank()[labeled.no_show].sum()
    assert (rank_sum - positives * (positives + 1) / 2) / (positives * negatives) > 0.7
    assert labeled.probability.mean() == pytest.approx(labeled.no_show.mean(), abs=0.03)

    tables["appointments"] = modify_scored_rows(
        tables["appointments"],
        "appointment_date",
        no_show="NOT no_show",
        status="'Missed'",
    )
    rescored_df = models.predict_no_show_probabilities(tables, SCORE_FROM)
    columns = ("appointment_id", "probability")
    assert dict(collect_sorted_rows(rescored_df, *columns)) == pytest.approx(
        dict(collect_sorted_rows(scored, *columns)), abs=2e-6
    )


def test_cost_model_is_accurate_without_label_leakage(tables):
    scored = models.predict_admission_costs(tables, SCORE_FROM).toArrow()
    billed = scored.to_pandas().query("total_cost > 0")
    assert ((billed.expected_cost / billed.total_cost - 1).abs() <= 0.3).mean() > 0.7

    tables["admissions"] = modify_scored_rows(
        tables["admissions"], "admission_date", total_cost="1"
    )
    rescored_df = models.predict_admission_costs(tables, SCORE_FROM)
    columns = ("admission_id", "expected_cost")
    assert dict(collect_sorted_rows(rescored_df, *columns)) == pytest.approx(
        dict(collect_sorted_rows(scored, *columns)), abs=0.011
    )


def test_no_show_model_learns_from_patient_history_and_scores_edge_cases(made_tables):
    appointments = [
        {
            "appointment_id": i,
            "patient_id": i % 20,
            "appointment_date": str(SCORE_FROM + timedelta(i - 400)),
            "no_show": i % 20 < 5,
        }
        for i in range(420)
    ]
    edge_cases = [
        {
            "appointment_id": 900,
            "appointment_date": "2099-12-31",
            "scheduled_day": "1900-01-01",
        },
        {"appointment_id": 901, "appointment_date": "2025-07-01", "patient_id": 77},
        {"appointment_id": 902, "appointment_date": "2025-02-30"},
        {"appointment_date": "2025-08-01"},
    ]
    scored_df = models.predict_no_show_probabilities(
        made_tables(appointments=appointments + edge_cases * 2), SCORE_FROM
    )
    scores = collect_sorted_rows(scored_df)
    assert [row[0] for row in scores] == [*range(400, 420), 900, 901]
    assert all(0 <= probability <= 1 for _, probability, _ in scores)
    assert all(
        (probability > 0.5) == no_show for _, probability, no_show in scores[:20]
    )


def test_cost_model_learns_nightly_rates_and_scores_edge_cases(made_tables):
    def make_admission(index):
        admission_date = SCORE_FROM + timedelta(index - 400)
        nights = 1 + index % 7
        return {
            "admission_id": index,
            "admission_date": str(admission_date),
            "discharge_date": str(admission_date + timedelta(nights)),
            "diagnosis": ["mild", "Severe "][index % 2],
            "total_cost": nights * [500, 1500][index % 2],
        }

    edge_cases = [
        make_admission(-1) | {"total_cost": -5},
        make_admission(-2) | {"total_cost": 0},
        make_admission(900)
        | {"diagnosis": None, "total_cost": None, "discharge_date": "2099-12-31"},
        make_admission(901) | {"discharge_date": "2024-01-01"},
    ]
    tables = made_tables(admissions=[*map(make_admission, range(420)), *edge_cases])
    *typical_rows, (admission_id, predicted_cost, _) = collect_sorted_rows(
        models.predict_admission_costs(tables, SCORE_FROM)
    )
    assert [row[1] for row in typical_rows] == pytest.approx(
        [row[2] for row in typical_rows], rel=0.05
    )
    assert (len(typical_rows), admission_id) == (
        20,
        900,
    ) and 0 < predicted_cost < float("inf")


@pytest.mark.parametrize("session", ["spark", "spark_at_scale"])
def test_matches_duplicates_without_identifiers_but_not_relatives(
    frame, folder, session, request
):
    # Synthetic population. Of every ten people, one has a duplicate with the same identifiers, one
    # has a duplicate with no identifiers, one has a twin and one shares a name with someone else.
    rng = random.Random(3)
    rows = []
    expected_matches = set()

    def random_name():
        return "".join(rng.choices("abdeiklmnorstu", k=7)).title()

    def random_birth_date():
        return str(date(1940, 1, 1) + timedelta(rng.randrange(30_000)))

    def add_patient(first_name, last_name, birth_date, id_number):
        identifiers = (
            (f"ZN{id_number:010d}", f"PL-{id_number:010d}")
            if id_number
            else ("UNKNOWN", None)
        )
        attributes = (
            first_name,
            last_name,
            birth_date,
            "Female",
            None,
            f"1 {random_name()} Row",
            *identifiers,
        )
        rows.append((len(rows), *attributes, None, datetime(2024, 1, 1)))
        return rows[-1][0]

    for person in range(1, 601):
        first_name, last_name, birth_date = (
            random_name(),
            random_name(),
            random_birth_date(),
        )
        original_id = add_patient(first_name, last_name, birth_date, person)
        name_variant = rng.choice([first_name, first_name + "h", first_name.upper()])
        if person % 10 == 0:
            add_patient(name_variant, last_name, birth_date, person)
        elif person % 10 == 1:
            expected_matches.add(
                (
                    add_patient(
                        name_variant, f" {last_name}", birth_date.replace("-", ""), None
                    ),
                    original_id,
                )
            )
        elif person % 10 == 2:
            add_patient(random_name(), last_name, birth_date, 1000 + person)
        elif person % 10 == 3:
            add_patient(first_name, last_name, random_birth_date(), 1000 + person)

    # A twin with the same phonetic name code has the lowest ID in every block the duplicates share.
    add_patient("Mwyhoeurrwyeddhoum", "Olrebat", "1961-05-04", 2000)
    original_id = add_patient("Martina", "Olrebat", "1961-05-04", 2001)
    expected_matches.add(
        (add_patient("Martinah", "Olrebat", "1961-05-04", None), original_id)
    )

    frame(rows, SCHEMAS["patients"]).write.parquet(f"{folder}/patients.parquet")
    matches_df = match_duplicate_patients(request.getfixturevalue(session), folder)
    assert (
        set(collect_sorted_rows(matches_df, "patient_id", "matched_patient_id"))
        == expected_matches
    )


def test_records_with_identical_attributes_are_compared_once_each(made_tables):
    # Synthetic patient.
    attributes = {
        "first_name": "Ash",
        "last_name": "Elm",
        "date_of_birth": "1990-01-02",
    }
    patients_df = made_tables(
        patients=[{"patient_id": i, **attributes} for i in range(300)]
    )["patients"]
    pairs_df = match_patients(
        patients_df.selectExpr("*", "patient_id AS master_id"), threshold=0
    )
    assert collect_sorted_rows(pairs_df, "patient_id", "matched_patient_id") == [
        (i, 0) for i in range(1, 300)
    ]


def test_empty_patients_table_returns_no_matches(spark, empty_tables):
    assert match_duplicate_patients(spark, empty_tables).isEmpty()
