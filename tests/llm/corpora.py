"""Helpers for generating small synthetic corpora and reading the sample tables without Spark."""

import hashlib
import random
import re

import pyarrow.parquet as pq

from lakeward.operators.frames import literal_frame

DOCUMENT_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n"),
    (None, "a row without an id"),
    (None, None),
    (9004, "the same row twice"),
    (9004, "the same row twice"),
    (9004, "another text under that id"),
    (-(2**63), "Ünïcödé 漢字 🙂 \x00 nul"),
]

_SYLLABLES = "ba de fi go hu ka lé mi no pü ra se ti vo wu xa ye zo an er".split()


def generate_text(seed: object, num_words: int) -> str:
    """Generate sentences of synthetic words, deterministic for a given seed."""
    rng = random.Random(str(seed))
    separators = [" "] * 16 + [", ", ". ", ". ", ".\n"]
    parts = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) + rng.choice(separators)
        for _ in range(num_words)
    )
    return "".join(parts).strip()


def documents(spark, rows, partitions: int = 3):
    return literal_frame(spark, rows, DOCUMENT_SCHEMA).repartition(partitions)


def read_table_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def tokenize_words(
    text: str | None, pattern: bytes = rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
) -> list[bytes]:
    return re.findall(pattern, (text or "").encode().lower())


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def sort_rows(rows) -> list[tuple]:
    """Sort rows from an iterable or DataFrame by ``repr``, which handles nulls and lists."""
    rows = rows.collect() if hasattr(rows, "collect") else rows
    return sorted(map(tuple, rows), key=repr)
