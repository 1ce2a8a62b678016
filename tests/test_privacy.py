import base64
from datetime import datetime

import pytest

from lakeward.hospital.privacy import ACCESS, POLICY
from lakeward.parallel import TableSkipped
from lakeward.privacy import policy
from lakeward.privacy.access import AccessDenied, Vault
from lakeward.privacy.audit import AuditTrail
from lakeward.privacy.keys import Key
from lakeward.privacy.securing import (
    OldCopiesRemain,
    describe_secured,
    rotate_key,
    secure_tables,
)
from lakeward.sources.zones import TableFolder, Zone
from tests.comparison import get_query_plan, collect_sorted_rows
from tests.hostile import EDGE_CASE_TEXT

# Both keys, and all people and identifiers below, are synthetic test data.
KEY = Key(b"made-up key of thirty-two bytes!")
OTHER_KEY = Key(bytes(32))


def test_masking_keeps_first_two_characters_of_longer_values(frame):
    df = frame(
        [
            *[
                (1, "Maple", 51234, 1.25),
                (2, "abc", -12, float("nan")),
                (3, "ab", 7, None),
            ],
            *[
                (4, "", None, None),
                (5, " \U00020bb7x", None, None),
                (6, None, None, None),
            ],
        ],
        "id int, text string, number int, fraction double",
    )
    assert [
        row[1:] for row in collect_sorted_rows(policy.mask_columns(df, df.columns[1:]))
    ] == [
        *[
            ("Ma****", "51****", "1.****"),
            ("ab****", "-1****", None),
            ("****", "****", None),
        ],
        *[("****", None, None), (" \U00020bb7****", None, None), (None, None, None)],
    ]


def test_encrypted_tokens_are_randomized_printable_and_round_trip(frame):
    df = frame(
        enumerate([None, *EDGE_CASE_TEXT, *EDGE_CASE_TEXT]), "id int, text string"
    )
    encrypted_df = policy.encrypt_columns(df, ["text"], KEY)
    null_token, *tokens = (token for _, token in collect_sorted_rows(encrypted_df))
    assert null_token is None and len(set(tokens)) == 2 * len(EDGE_CASE_TEXT)
    assert all(token.isascii() and token.isprintable() for token in tokens)
    assert collect_sorted_rows(
        policy.decrypt_columns(encrypted_df, ["text"], KEY)
    ) == collect_sorted_rows(df)


def test_undecryptable_values_are_returned_unchanged(frame):
    def make_token(key):
        return policy.encrypt_columns(
            frame([("secret",)], "t string"), ["t"], key
        ).first()[0]

    valid_token = make_token(KEY)
    other_key_token = make_token(OTHER_KEY)
    # Deliberately corrupt tokens: one altered, one truncated, and one from OTHER_KEY with KEY's ID.
    corrupt_tokens = [
        valid_token[:12] + "AB"[valid_token[12] == "A"] + valid_token[13:],
        valid_token[:15],
        KEY.id + other_key_token[8:],
    ]
    invalid_df = frame(
        [
            (text,)
            for text in [other_key_token, *corrupt_tokens, f"{KEY.id}:", "clear", ""]
        ],
        "t string",
    )
    assert collect_sorted_rows(
        policy.decrypt_columns(invalid_df, ["t"], KEY)
    ) == collect_sorted_rows(invalid_df)


def test_secrets_do_not_leak_into_query_plans_or_key_repr(spark):
    df = spark.range(1).selectExpr("id AS a", "id AS b")
    secured_df = policy.apply_policy(
        df, policy.Policy(encrypted=("a",), hashed=("b",)), KEY
    )
    secured_df.collect()
    output = "".join(
        [
            repr(KEY),
            *(get_query_plan(secured_df, mode) for mode in ("extended", "codegen")),
        ]
    )
    for secret in (KEY.material, KEY.hash_salt):
        for encoded in (
            secret.decode("latin-1"),
            secret.hex(),
            base64.b64encode(secret).decode(),
        ):
            assert encoded.lower() not in output.lower()


def test_keys_and_policies_are_validated(spark, tmp_path):
    (tmp_path / "key").write_text(KEY.material.hex() + "\n")
    assert Key.read(spark, str(tmp_path / "key")) == KEY
    with pytest.raises(ValueError):
        Key(b"too short")
    with pytest.raises(ValueError):
        policy.Policy.from_dict({"masked": ["phone"], "hashed": ["phone"]})


@pytest.fixture
def vault(spark, tmp_path):
    """Build a vault with one secured table, skipping a second, deliberately corrupt table."""
    (tmp_path / "patients.csv").write_text(
        "id,first_name,name,national_id\n1,Maple,Ash,ZN1\n"
    )
    (tmp_path / "broken.parquet").write_text("not Parquet")
    zone = Zone(spark, f"{tmp_path}/secured")
    audit = AuditTrail(spark, f"{tmp_path}/audit")
    with pytest.warns(TableSkipped, match="broken"):
        outcome = secure_tables(
            TableFolder(spark, str(tmp_path)), POLICY, KEY, zone, audit
        )
    assert collect_sorted_rows(zone.failures(), "table_name", "error_message") == list(
        outcome.failed.items()
    )
    assert (list(outcome.done), list(outcome.failed)) == (["patients"], ["broken"])
    return Vault(zone, POLICY, KEY, ACCESS, audit)


def test_policy_matches_exact_column_names_and_preserves_column_order(vault):
    secured_tables = vault.secured.tables()
    ((*other_values, token),) = collect_sorted_rows(secured_tables["patients"])
    assert other_values == [1, "Ma****", "Ash"] and token.startswith(KEY.id)
    assert collect_sorted_rows(
        describe_secured(secured_tables, POLICY), "column_name", "treatment"
    ) == [
        *[
            ("first_name", "mask"),
            ("id", "clear"),
            ("name", "clear"),
            ("national_id", "encrypt"),
        ]
    ]


def test_only_doctors_have_read_access_and_every_request_is_audited(vault, tmp_path):
    (tmp_path / "secured" / "damaged.parquet").write_text("not Parquet")
    for user in ("admin", "stranger"):
        with pytest.raises(AccessDenied):
            vault.preview(user)
    with pytest.warns(TableSkipped, match="damaged"):
        preview = vault.preview("doctor")
    assert ("patients", 1, "national_id", "ZN1") in collect_sorted_rows(preview.cells)
    assert list(preview.failed) == ["damaged"]
    assert collect_sorted_rows(vault.read("doctor", "patients")) == [
        (1, "Ma****", "Ash", "ZN1")
    ]
    assert collect_sorted_rows(vault.audit.read(), "user_name", "action_name") == [
        ("admin", "decrypt_data_refused"),
        *[("doctor", "decrypt_data")] * 2,
        ("stranger", "decrypt_data_refused"),
        ("system", "run_security"),
    ]


def read_raw_vault_contents(vault):
    """Read the patients Parquet files directly, bypassing access control and decryption."""
    return vault.secured.spark.read.parquet(vault.secured.table("patients").path)


def test_only_new_key_decrypts_after_key_rotation(vault):
    for _ in range(2):
        rotate_key(vault.secured, POLICY, KEY, OTHER_KEY, vault.audit)
    for key, expected_count in ((KEY, 0), (OTHER_KEY, 1)):
        decrypted_df = policy.decrypt_columns(
            read_raw_vault_contents(vault), POLICY.encrypted, key
        )
        assert decrypted_df.filter("national_id = 'ZN1'").count() == expected_count


def test_stricter_policy_removes_plaintext_or_warns_about_stale_copies(
    vault, frame, next_run
):
    tables = {"patients": frame([("Ash",)], "name string")}
    stricter_policy = policy.Policy(("name",))
    secure_tables(tables, stricter_policy, KEY, vault.secured, vault.audit)
    assert collect_sorted_rows(read_raw_vault_contents(vault), "name") == [("As****",)]
    previous_folders = vault.secured.table("patients").write_folders()
    next_run()
    with pytest.warns(OldCopiesRemain) as caught:
        secure_tables(tables, stricter_policy, KEY, vault.secured, vault.audit)
    assert caught.pop(OldCopiesRemain).message.folders == previous_folders


def test_decrypt_for_review_reports_status_per_value(frame):
    plaintext_df = frame([("secret",)], "t string")
    valid_token, other_key_token = (
        policy.encrypt_columns(plaintext_df, ["t"], k).first().t
        for k in (KEY, OTHER_KEY)
    )
    mixed_df = frame(
        enumerate([valid_token, other_key_token, "clear", None]), "id int, t string"
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(policy.decrypt_for_review(mixed_df, "t", KEY))
    ] == [
        ("secret", "decrypted"),
        (None, "unchanged"),
        ("clear", "unchanged"),
        (None, "missing"),
    ]


def test_audit_trail_prevents_log_injection(spark, tmp_path):
    audit = AuditTrail(spark, str(tmp_path))
    audit.record(
        "eve | x", "read\n2024-01-01 | doctor | y ", datetime(2024, 3, 10, 2, 30)
    )
    expected_line = (
        "2024-03-10 02:30:00.000000 | eve / x | read 2024-01-01 | doctor | y \n"
    )
    assert (
        "".join(path.read_text() for path in tmp_path.glob("*/part-*")) == expected_line
    )
    expected_entry = (
        datetime(2024, 3, 10, 2, 30),
        "eve / x",
        "read 2024-01-01 | doctor | y ",
    )
    assert collect_sorted_rows(audit.read()) == [expected_entry]
