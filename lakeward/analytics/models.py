"""Predictive models that train on rows before a cutoff date and score rows on or after it.

To prevent target leakage, no feature uses the outcome of any scored row.
"""

from datetime import date

from pyspark.sql import DataFrame

from lakeward.analytics.stays import get_dated_admissions
from lakeward.analytics.visits import (
    MAX_REMINDERS,
    get_dated_appointments,
    get_doctor_specialties,
    with_reminder_counts,
)
from lakeward.functions.dates import FIRST_DAY, parse_date_column
from lakeward.functions.text import category
from lakeward.operators.frames import Tables
from lakeward.operators.joins import salted_lookup_join
from lakeward.operators.regression import (
    fit_logistic_regression,
    fit_linear_regression,
    with_target_encoding,
)
from lakeward.operators.versions import newest_rows
from lakeward.sources.scratch import written

_NO_SHOW_FEATURES = (
    "ln(1 + greatest(wait_days, 0))",
    "wait_days = 0",
    "coalesce(wait_days < 0, true)",
    f"least(reminders, {MAX_REMINDERS})",
    "reminders > 0",
    "datediff(visit_day, born) / 3650",
    "born IS NULL",
    *(f"weekday(visit_day) = {day}" for day in range(6)),
    "patient_id_effect",
    "specialty_effect",
)

_COST_FEATURES = (
    "ln(greatest(nights, 1))",
    "1 / (1 + nights)",
    "nights = 0",
    "room_type_effect",
    "room_type_effect / (1 + nights)",
    "diagnosis_effect",
)


def predict_no_show_probabilities(tables: Tables, score_from: date) -> DataFrame:
    """Predict the no-show ``probability`` of each appointment on or after ``score_from``.

    Uses logistic regression on booking lead time, reminder count, age, weekday, and the historical
    no-show rates of the patient and the specialty.
    """
    appointments = get_dated_appointments(tables).filter("visit_day IS NOT NULL")
    appointments = appointments.select(
        "appointment_id", "patient_id", "doctor_id", "visit_day", "wait_days", "no_show"
    )
    patients = newest_rows(tables["patients"], "date_of_birth")
    birth_dates = patients.select(
        "patient_id", parse_date_column(patients, "date_of_birth").alias("born")
    )
    enriched = with_reminder_counts(appointments, tables)
    enriched = salted_lookup_join(
        enriched,
        birth_dates.filter(f"born > '{FIRST_DAY}'"),
        ["patient_id"],
        keys_from=appointments,
    )
    enriched = salted_lookup_join(
        enriched, get_doctor_specialties(tables), ["doctor_id"], keys_from=appointments
    )
    is_scored = f"visit_day >= DATE '{score_from}'"
    labelled = written(
        enriched.selectExpr("*", f"IF({is_scored}, NULL, double(no_show)) AS label")
    )
    encoded = written(
        with_target_encoding(
            labelled, "appointment_id", "label", patient_id=6, specialty=200
        )
    )
    probability_expr = fit_logistic_regression(encoded, _NO_SHOW_FEATURES)
    return encoded.filter(is_scored).selectExpr(
        "appointment_id", f"round({probability_expr}, 6) AS probability", "no_show"
    )


def predict_admission_costs(tables: Tables, score_from: date) -> DataFrame:
    """Predict the ``expected_cost`` of each admission on or after ``score_from``.

    Uses linear regression of log cost on length of stay, room type and diagnosis, so effects are
    multiplicative and a few extreme outliers have little influence on the fit.
    """
    admissions = get_dated_admissions(tables).filter("nights >= 0")
    admissions = admissions.select(
        "admission_id", "room_id", "admitted", "nights", "diagnosis", "total_cost"
    )
    enriched = salted_lookup_join(
        admissions, newest_rows(tables["rooms"], "room_type"), ["room_id"]
    )
    enriched = enriched.withColumns(
        {name: category(name) for name in ("room_type", "diagnosis")}
    )
    is_scored = f"admitted >= DATE '{score_from}'"
    label_expr = (
        f"IF(NOT {is_scored} AND total_cost > 0, ln(total_cost), NULL) AS label"
    )
    log_cost_per_night = "label - ln(nights + 0.5D)"
    labelled = written(enriched.selectExpr("*", label_expr))
    encoded = with_target_encoding(
        labelled, "admission_id", log_cost_per_night, room_type=5, diagnosis=2
    )
    return encoded.filter(is_scored).selectExpr(
        "admission_id",
        f"greatest(round(exp({fit_linear_regression(encoded, _COST_FEATURES)}), 2), 0.01D) AS expected_cost",
        "total_cost",
    )
