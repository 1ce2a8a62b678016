"""Masking, encryption and access control policies for hospital data."""

from lakeward.privacy.access import AccessPolicy
from lakeward.privacy.policy import Policy

# Sensitive columns: mask personal and financial data, encrypt identifiers and health data.
POLICY = Policy(
    masked=(
        "first_name",
        "last_name",
        "nurse_first_name",
        "nurse_last_name",
        "phone",
        "street",
        "city",
        "state",
        "postal_code",
        "salary",
        "total_cost",
        "notes",
    ),
    encrypted=(
        "national_id",
        "insurance_number",
        "diagnosis",
        "hypertension",
        "diabetes",
        "handicap",
        "dialysis",
    ),
)

# Leave total_cost unmasked because it is the measure in the admissions fact table.
WAREHOUSE_POLICY = POLICY.leaving_clear("total_cost")

ACCESS = AccessPolicy(
    roles={"doctor": "doctor", "admin": "admin", "analyst": "analyst"},
    readers=("doctor",),
)
