"""Predefined privacy jobs that run on a folder of tables.

Jobs that encrypt use the caller's key. If none is given they generate an ephemeral key, so their
output cannot be decrypted later. Failed tables are skipped with a `TableSkipped`.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.functions.columns import ARRIVAL_COLUMN
from lakeward.hospital.privacy import ACCESS, POLICY
from lakeward.hospital.tables import open_raw_tables, open_hospital_tables
from lakeward.operators.frames import literal_frame, union_all
from lakeward.operators.versions import newest_rows
from lakeward.parallel import run_concurrently
from lakeward.privacy import policy, securing
from lakeward.privacy.access import CELL_SCHEMA, AccessDenied, Vault
from lakeward.privacy.audit import AuditTrail
from lakeward.privacy.keys import Key
from lakeward.sources.scratch import new_scratch_path
from lakeward.sources.zones import Zone


def _create_vault(spark: SparkSession, key: Key | None) -> Vault:
    scratch_path = new_scratch_path(spark, "secured")
    secured_zone = Zone(spark, f"{scratch_path}/secured")
    audit = AuditTrail(spark, f"{scratch_path}/audit")
    return Vault(secured_zone, POLICY, key or Key.generate(), ACCESS, audit)


def secure_all_tables(
    spark: SparkSession, folder: str, key: Key | None = None
) -> DataFrame:
    """Mask and encrypt every table, write the secured zone and return a per-column summary."""
    vault = _create_vault(spark, key)
    tables = open_raw_tables(spark, folder)
    results = securing.secure_tables(
        tables, POLICY, vault.key, vault.secured, vault.audit
    )
    return securing.describe_secured(results.done, POLICY)


def reveal_for_role(
    spark: SparkSession, folder: str, key: Key | None = None
) -> DataFrame:
    """Secure the tables and return the access outcome and preview for each known user and a guest."""
    vault = _create_vault(spark, key)
    tables = open_hospital_tables(spark, folder)
    securing.secure_tables(tables, POLICY, vault.key, vault.secured, vault.audit)

    def preview_as_user(user: str) -> DataFrame:
        try:
            outcome, cells_df = "granted", vault.preview(user).cells
        except AccessDenied:
            outcome, cells_df = "denied", literal_frame(
                spark, [(None,) * 4], CELL_SCHEMA
            )
        return cells_df.select(
            F.lit(user).alias("user_name"), F.lit(outcome).alias("outcome"), "*"
        )

    users = [*ACCESS.roles, "guest"]
    return union_all(
        run_concurrently(spark, *(partial(preview_as_user, user) for user in users))
    )


def rotate_encryption_key(spark: SparkSession, folder: str) -> DataFrame:
    """Secure patients and admissions, rotate the key and count the tokens the new key decrypts."""
    vault = _create_vault(spark, None)
    tables = open_hospital_tables(spark, folder)
    new_key = Key.generate()
    selected_tables = {name: tables[name] for name in ("patients", "admissions")}
    securing.secure_tables(
        selected_tables, POLICY, vault.key, vault.secured, vault.audit
    ).require_all()
    rotated_tables = securing.rotate_key(
        vault.secured, POLICY, vault.key, new_key, vault.audit
    )
    return securing.count_decryptable_tokens(rotated_tables, POLICY, new_key)


def mask_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return the masked names, phone numbers and salaries of all patients and doctors."""
    tables = open_hospital_tables(spark, folder)
    common_columns = ("first_name", "last_name", "phone")
    doctors_df = tables["doctors"].selectExpr(
        "'doctors' AS table_name",
        "doctor_id AS person_id",
        *common_columns,
        "salary",
        ARRIVAL_COLUMN,
    )
    patients_df = tables["patients"].selectExpr(
        "'patients'", "patient_id", *common_columns, "NULL", ARRIVAL_COLUMN
    )
    return policy.mask_columns(doctors_df.union(patients_df), POLICY.masked)


def encrypt_columns(
    spark: SparkSession, folder: str, key: Key | None = None
) -> DataFrame:
    """Return encrypted patient identifiers alongside their decrypted values."""
    key = key or Key.generate()
    identifier_columns = ("national_id", "insurance_number")
    encrypted_df = policy.encrypt_columns(
        open_hospital_tables(spark, folder)["patients"], identifier_columns, key
    )
    tokens_df = encrypted_df.selectExpr(
        "patient_id",
        ARRIVAL_COLUMN,
        "national_id AS national_id_token",
        "insurance_number AS insurance_token",
        *identifier_columns,
    )
    return policy.decrypt_columns(tokens_df, identifier_columns, key)


def hash_identifiers(
    spark: SparkSession, folder: str, salt: str = "test-salt:"
) -> DataFrame:
    """Hash patient identifiers so they remain joinable. Pass a secret salt for real data."""
    identifiers_df = open_hospital_tables(spark, folder)["patients"].selectExpr(
        "patient_id",
        ARRIVAL_COLUMN,
        "national_id AS national_id_hash",
        "insurance_number AS insurance_hash",
    )
    return policy.hash_columns(
        identifiers_df, ("national_id_hash", "insurance_hash"), salt.encode()
    )


def masked_group_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Measure patient re-identification risk from masked names, birth date and gender."""
    quasi_identifiers = ("first_name", "last_name", "date_of_birth", "gender")
    patients_df = newest_rows(
        open_hospital_tables(spark, folder)["patients"], *quasi_identifiers
    )
    group_sizes_df = securing.summarize_k_anonymity(
        policy.mask_columns(patients_df, POLICY.masked), quasi_identifiers
    )
    return group_sizes_df.withColumnRenamed("member_count", "patient_count")
