"""Probabilistic record linkage for patient records that share no identifier.

Records that agree on any blocking key form a block, and all pairs within a block are compared.
Each key combines selective attributes, such as date of birth and name. Blocks are never truncated:
a large block is distributed across tasks. Exact duplicates are first collapsed to their lowest id
and compared only with that record, so they do not inflate the blocks.

A logistic regression scores the comparison features. It needs no manual labels, because the
identifiers already establish whether many of the pairs match.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.functions.columns import alias_expressions
from lakeward.functions.dates import parse_date
from lakeward.hospital.tables import IDENTIFIER_PATTERNS
from lakeward.operators.joins import fan_out_join, salted_lookup_join
from lakeward.operators.regression import fit_logistic_regression
from lakeward.sources.scratch import written

# Placeholders entered for missing values, after normalisation to letters and digits.
NULL_PLACEHOLDERS = ("", "0", "19000101", "na", "null", "unknown")

_MATCH_ATTRIBUTES = {
    "first": "first_name",
    "last": "last_name",
    "born": "date_of_birth",
    "gender": "gender",
    "address": "address",
    "phone": "phone",
}

_BLOCKING_KEYS = (
    ("born", "last", "first"),
    ("born", "last", "soundex(first)"),
    ("born", "last"),
    ("born", "first"),
    ("born", "soundex(first)"),
    ("born", "address"),
    ("born", "phone"),
    ("first", "last", "year(born)"),
    ("first", "last", "month(born)", "day(born)"),
    ("soundex(first)", "address"),
    ("soundex(first)", "phone"),
)


def _similarity_sql(column: str) -> str:
    return f"1 - levenshtein(a.{column}, b.{column}) / greatest(length(a.{column}), length(b.{column}))"


_COMPARISONS = {
    "first_likeness": _similarity_sql("first"),
    "first_is_close": "levenshtein(a.first, b.first) <= 1",
    "first_is_missing": "a.first IS NULL OR b.first IS NULL",
    "last_likeness": _similarity_sql("last"),
    "last_is_missing": "a.last IS NULL OR b.last IS NULL",
    "born_agrees": "a.born = b.born",
    "born_differs": "a.born != b.born",
    "gender_differs": "a.gender != b.gender",
    "address_likeness": _similarity_sql("address"),
    "phone_agrees": "a.phone = b.phone",
    "crowding": "ln(block_size)",
    "first_commonness": "ln(greatest(a.first_holders, b.first_holders))",
    "last_commonness": "ln(least(a.last_holders, b.last_holders))",
}


def match_patients(clustered_df: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Return pairs with no shared identifier whose ``match_probability`` exceeds the threshold.

    Expects one row per patient, with valid identifiers and the ``master_id`` of its cluster.
    ``is_linked`` marks pairs that are already connected transitively through identifiers.
    """
    patients = written(_normalise_attributes(clustered_df))
    pairs = written(
        _compare_pairs(
            written(_generate_candidate_pairs(patients)), _with_name_counts(patients)
        )
    )
    probability_sql = fit_logistic_regression(pairs, list(_COMPARISONS))
    return (
        pairs.filter("NOT shares_identifier")
        .selectExpr(
            "patient_id",
            "matched_patient_id",
            f"round({probability_sql}, 4) AS match_probability",
            "is_linked",
        )
        .filter(f"match_probability > {threshold}")
    )


def _normalise_attributes(patients: DataFrame) -> DataFrame:
    """Normalise match attributes to lower-case alphanumerics and replace placeholders with null."""
    normalised = {
        name: rf"regexp_replace(lower(string({source})), r'[^\p{{L}}\p{{N}}]+', '')"
        for name, source in _MATCH_ATTRIBUTES.items()
    }
    cleansed = {
        name: F.when(~F.col(name).isin(*NULL_PLACEHOLDERS), F.col(name))
        for name in _MATCH_ATTRIBUTES
    }
    birth_date = parse_date(
        F.expr("concat_ws('-', left(born, 4), substr(born, 5, 2), substr(born, 7))")
    )
    return (
        patients.select(
            "patient_id",
            "master_id",
            *IDENTIFIER_PATTERNS,
            *alias_expressions(**normalised),
        )
        .withColumns(cleansed)
        .withColumn("born", birth_date)
        .replace({"f": "female", "m": "male", "o": "other"}, subset="gender")
    )


def _with_name_counts(patients: DataFrame) -> DataFrame:
    """Add first and last name frequencies, since a match on a common name is weak evidence."""
    with_counts = patients
    for column in ("first", "last"):
        name_counts = patients.groupBy(column).agg(
            F.count("*").alias(f"{column}_holders")
        )
        with_counts = salted_lookup_join(
            with_counts, name_counts, [column], keys_from=patients
        )
    return with_counts


def _generate_candidate_pairs(patients: DataFrame) -> DataFrame:
    """Return candidate id pairs, each with the size of the smallest block that contains it."""
    block_keys = (
        f"IF({' OR '.join(f'{part} IS NULL' for part in key_parts)}, NULL,"
        f" xxhash64({key_index}, {', '.join(key_parts)}))"
        for key_index, key_parts in enumerate(_BLOCKING_KEYS)
    )
    with_details = patients.selectExpr(
        "*", f"struct({', '.join(_MATCH_ATTRIBUTES)}) AS details"
    )
    groups = with_details.groupBy("details").agg(
        *alias_expressions(lowest="min(patient_id)", copies="count(*)")
    )
    deduplicated = written(
        groups.select("*", "details.*")
        .selectExpr(
            *groups.columns, f"array_compact(array({', '.join(block_keys)})) AS blocks"
        )
        .filter("size(blocks) > 0")
    )
    block_members = deduplicated.selectExpr(
        "lowest AS patient_id", "copies", "explode(blocks) AS block"
    )
    block_sizes = block_members.groupBy("block").agg(
        *alias_expressions(size="sum(copies)", members="count(*)")
    )
    left_df = written(
        salted_lookup_join(
            block_members, block_sizes.filter("members > 1"), ["block"], "inner"
        )
    )
    right_df = left_df.selectExpr("block", "patient_id AS matched_patient_id")
    duplicates = salted_lookup_join(
        with_details, deduplicated.filter("copies > 1"), ["details"], "inner"
    )
    return (
        fan_out_join(left_df, right_df, ["block"])
        .select("patient_id", "matched_patient_id", "size")
        .union(duplicates.select("patient_id", "lowest", "copies"))
        .filter("patient_id > matched_patient_id")
        .groupBy("patient_id", "matched_patient_id")
        .agg(*alias_expressions(block_size="min(size)"))
    )


def _compare_pairs(candidates: DataFrame, patients: DataFrame) -> DataFrame:
    """Compute comparison features, and label pairs that have all four identifiers as linked or not.

    Unlinked pairs with a missing identifier may still be true matches, so they stay unlabelled.
    Linked pairs with a missing identifier do too, to avoid inflating the match rate.
    """
    left_df = patients.selectExpr("patient_id", "struct(*) AS a")
    right_df = patients.selectExpr("patient_id AS matched_patient_id", "struct(*) AS b")
    pairs = salted_lookup_join(
        candidates.join(left_df, "patient_id"),
        right_df,
        ["matched_patient_id"],
        keys_from=candidates,
    )
    is_linked = "a.master_id = b.master_id"
    shares_identifier = (
        "(a.national_id = b.national_id OR a.insurance_number = b.insurance_number)"
    )
    identifiers = (
        "concat(a.national_id, b.national_id, a.insurance_number, b.insurance_number)"
    )
    return pairs.select(
        "patient_id",
        "matched_patient_id",
        *alias_expressions(
            is_linked=is_linked,
            shares_identifier=f"{shares_identifier} IS TRUE",
            label=f"IF({identifiers} IS NULL, NULL, double({is_linked}))",
            **_COMPARISONS,
        ),
    )
