"""Reference DuckDB SQL for each profile, used by tests to verify the Spark jobs."""

from itertools import combinations

from lakeward.hospital.sql import (
    INTEGER_TYPES,
    columns,
    count_where,
    day,
    null_cells,
    null_columns,
    union,
)
from lakeward.hospital.tables import (
    CATEGORICAL_COLUMNS,
    COLUMN_TYPES,
    DATE_STRING_COLUMNS,
    PRIMARY_KEYS,
)


def _column_labels_sql(table: str, column: str) -> str:
    return f"'{table}' AS table_name, '{column}' AS column_name"


def _numeric_values_sql(table: str, value_expr: str) -> str:
    """Build a subquery of non-null values ``v`` and their exact offsets ``d`` from the minimum."""
    return f"""(SELECT {value_expr}::BIGINT AS v, v::HUGEINT - min(v) OVER () AS d
        FROM {table} WHERE {value_expr} IS NOT NULL)"""


def _value_counts_sql(table: str, column: str) -> str:
    return f"""(SELECT {column}::VARCHAR AS v, count(*) AS n
        FROM {table} WHERE {column} IS NOT NULL GROUP BY 1)"""


_DATE_COLUMNS = [(table, column, column) for table, column in columns(["date"])] + [
    (table, column, day(column))
    for table, names in DATE_STRING_COLUMNS.items()
    for column in names
]

PROFILE_ALL_TABLES = union(
    f"""SELECT {_column_labels_sql(table, column)}, row_count, present_count,
        row_count - present_count AS null_count, null_count / nullif(row_count, 0) AS null_rate,
        distinct_count, distinct_count / nullif(present_count, 0) AS distinct_share,
        top.*, numbers.*
    FROM (SELECT count(*) AS row_count, count({column}) AS present_count,
            count(DISTINCT {column}) AS distinct_count FROM {table})
    POSITIONAL JOIN (SELECT first(v ORDER BY n DESC, v) AS top_value, max(n) AS top_count
        FROM {_value_counts_sql(table, column)}) top
    POSITIONAL JOIN (SELECT avg(v) AS mean_value, stddev_samp(d) AS stddev_value,
            min(v) AS min_value, max(v) AS max_value
        FROM {_numeric_values_sql(table, column if (table, column) in columns(INTEGER_TYPES) else "NULL")}
    ) numbers""" for table, column in columns()
)

TABLE_OVERVIEW = union(
    f"""SELECT '{table}' AS table_name, count(*) AS row_count, {len(names)} AS column_count,
        {" + ".join(f"(count({name}) = count(*))::INT" for name in names)} AS complete_columns,
        column_count - complete_columns AS columns_with_nulls,
        {count_where(null_cells(names) + " = 0")} AS complete_rows,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT {", ".join(names)} FROM {table}))
            AS surplus_rows
    FROM {table}"""
    for table, names in COLUMN_TYPES.items()
)

_IS_BOOLEAN = "regexp_full_match(v, '[tT][rR][uU][eE]|[fF][aA][lL][sS][eE]')"
_IS_NUMBER = "regexp_full_match(v, '[+-]?[0-9]+([.][0-9]+)?')"

PROFILE_TYPES = union(
    f"""SELECT {_column_labels_sql(table, column)},
        CASE present_count WHEN 0 THEN 'empty' WHEN boolean_count THEN 'boolean'
            WHEN numeric_count THEN 'numeric' WHEN date_count THEN 'temporal'
            ELSE if(variety <= 50, 'categorical', 'text') END AS kind,
        * EXCLUDE (variety)
    FROM (SELECT count(v) AS present_count, {count_where(_IS_BOOLEAN)} AS boolean_count,
            {count_where(_IS_NUMBER)} AS numeric_count,
            count({"v" if (table, column) in columns(["date"]) else day("v")}) AS date_count,
            count(DISTINCT v) AS variety
        FROM (SELECT {column}::VARCHAR AS v FROM {table}))"""
    for table, column in columns()
)

PROFILE_NUMERIC = union(
    f"""SELECT {_column_labels_sql(table, column)}, count(*) AS value_count,
        {count_where("v = 0")} AS zero_count, {count_where("v < 0")} AS negative_count,
        sum(v)::DECIMAL(38, 0) AS sum_value, avg(v) AS mean_value,
        max(d)::DECIMAL(38, 0) AS range_value, var_samp(d) AS variance_value,
        stddev_samp(d) AS stddev_value,
        round(avg(e ** 3) / nullif(avg(e ** 2) ** 1.5, 0), 6) AS skewness,
        round(avg(e ** 4) / nullif(avg(e ** 2) ** 2, 0) - 3, 6) AS kurtosis
    FROM (SELECT *, d - avg(d) OVER () AS e FROM {_numeric_values_sql(table, column)})"""
    for table, column in columns(INTEGER_TYPES)
)

_PERCENTILES = ", ".join(
    f"quantile_cont(v, {p / 100}) AS p{p:02d}" for p in (5, 25, 50, 75, 95)
)

PROFILE_QUANTILES = union(
    f"""SELECT {_column_labels_sql(table, column)}, count(*) AS value_count, {_PERCENTILES}, p75 - p25 AS iqr
    FROM {_numeric_values_sql(table, column)}"""
    for table, column in columns(INTEGER_TYPES)
)

_HISTOGRAM_COLUMNS = [
    (table, column, column) for table, column in columns(INTEGER_TYPES)
] + [
    (table, column, f"({date_expr} - DATE '1970-01-01')")
    for table, column, date_expr in _DATE_COLUMNS
]

PROFILE_HISTOGRAM = union(
    f"""SELECT {_column_labels_sql(table, column)}, bin_no, low + (bin_no - 1) * span / 20 AS bin_start,
        low + bin_no * span / 20 AS bin_end, count(*) AS value_count
    FROM (SELECT v - d AS low, max(d) OVER () AS span,
            least(1 + coalesce(20 * d // nullif(span, 0), 0), 20)::INT AS bin_no
        FROM {_numeric_values_sql(table, value_expr)})
    GROUP BY bin_no, low, span"""
    for table, column, value_expr in _HISTOGRAM_COLUMNS
)

PROFILE_FREQUENCIES = union(
    f"""SELECT {_column_labels_sql(table, column)}, (row_number() OVER (ORDER BY n DESC, v))::INT AS rank_no,
        v AS value_text, n AS value_count, n / sum(n) OVER () AS share
    FROM {_value_counts_sql(table, column)} QUALIFY rank_no <= 10"""
    for table, column in columns()
)

_WORD_COUNT = r"len(regexp_extract_all(v, '[^ \t\n\r]+'))"
_HAS_NON_ASCII = r"regexp_matches(v, '[^\x00-\x7F]')"

PROFILE_TEXT = union(
    f"""SELECT {_column_labels_sql(table, column)}, count(v) AS present_count,
        {count_where("v = ''")} AS empty_count, {count_where("v <> trim(v, ' ')")} AS padded_count,
        {count_where(_HAS_NON_ASCII)} AS non_ascii_count, min(length(v))::INT AS min_length,
        avg(length(v)) AS mean_length, max(length(v))::INT AS max_length,
        coalesce(sum({_WORD_COUNT}), 0)::BIGINT AS word_count
    FROM (SELECT {column} AS v FROM {table})""" for table, column in columns(["string"])
)

PROFILE_DATES = union(
    f"""SELECT {_column_labels_sql(table, column)}, count({date_expr}) AS valid_count,
        count({column}) - count({date_expr}) AS invalid_count, min({date_expr}) AS earliest,
        max({date_expr}) AS latest, (latest - earliest)::INT AS span_days
    FROM {table}""" for table, column, date_expr in _DATE_COLUMNS
)

PROFILE_CORRELATIONS = union(
    f"""SELECT '{table}' AS table_name, '{a}' AS column_a, '{b}' AS column_b,
        count(*) AS pair_count,
        CASE WHEN max(x) > 0 AND max(y) > 0 THEN round(corr(x, y), 6) END AS coefficient
    FROM (SELECT {a}::HUGEINT - min({a}) OVER () AS x, {b}::HUGEINT - min({b}) OVER () AS y
        FROM {table} WHERE {a} IS NOT NULL AND {b} IS NOT NULL)"""
    for (table, a), (other_table, b) in combinations(columns(INTEGER_TYPES), 2)
    if table == other_table
)

PROFILE_DUPLICATES = union(
    f"""SELECT '{table}' AS table_name, {PRIMARY_KEYS[table]} AS row_id, count(*) AS copies,
        min(received_at) AS first_received_at, max(received_at) AS last_received_at
    FROM {table} GROUP BY {", ".join(names)} HAVING count(*) > 1"""
    for table, names in COLUMN_TYPES.items()
)

_DRIFT_COLUMNS = [
    ("patients", "gender"),
    ("patients", "department_id"),
    ("admissions", "diagnosis"),
    ("appointments", "status"),
    ("appointments", "no_show"),
    ("appointments", "doctor_id"),
]

# Values absent from a month add their full baseline share: 1 minus that of the values present.
PROFILE_DRIFT = union(
    f"""SELECT {_column_labels_sql(table, column)}, upload_month, month_rows::BIGINT AS row_count,
        coalesce(sum(n) FILTER (v IS NULL), 0) / month_rows AS null_rate,
        (sum(abs(n / month_rows - usual / all_rows)) + 1 - sum(usual) / all_rows) / 2 AS distance
    FROM (SELECT *, sum(n) OVER (PARTITION BY upload_month) AS month_rows,
            sum(n) OVER (PARTITION BY v) AS usual, sum(n) OVER () AS all_rows
        FROM (SELECT date_trunc('month', received_at)::DATE AS upload_month, {column} AS v,
            count(*) AS n FROM {table} GROUP BY ALL))
    GROUP BY upload_month, month_rows, all_rows"""
    for table, column in _DRIFT_COLUMNS
)

PROFILE_MISSING_PATTERNS = union(
    f"""SELECT '{table}' AS table_name, {null_columns(names)} AS null_columns,
        count(*) AS row_count, count(*) / sum(count(*)) OVER () AS share
    FROM {table} GROUP BY null_columns""" for table, names in COLUMN_TYPES.items()
)

# Append an all-null row so an empty table still has a result per column pair; counts are unaffected.
_CATEGORY_CELLS = union(
    f"""SELECT '{table}' AS table_name, unnest({list(names)}) AS name,
        unnest(range({len(names)})) AS place, row_no,
        unnest([{", ".join(f"{name}::VARCHAR" for name in names)}]) AS v
    FROM (SELECT *, row_number() OVER () AS row_no FROM {table}
        UNION ALL BY NAME SELECT 0 AS row_no)"""
    for table, names in CATEGORICAL_COLUMNS.items()
)

# Compute chi-squared from the observed cells; each empty cell contributes its expected count.
PROFILE_ASSOCIATIONS = f"""
    WITH cells AS MATERIALIZED (FROM ({_CATEGORY_CELLS})),
    observed AS (
        SELECT [table_name, a.name, b.name] AS pair, a.v AS x, b.v AS y, count(a.v || b.v) AS n
        FROM cells a JOIN cells b USING (table_name, row_no) WHERE a.place < b.place GROUP BY ALL),
    expected AS (
        SELECT *, sum(n) OVER (PARTITION BY pair, x) * sum(n) OVER (PARTITION BY pair, y)
            / sum(n) OVER (PARTITION BY pair) AS e FROM observed)
    SELECT pair[1] AS table_name, pair[2] AS column_a, pair[3] AS column_b,
        sum(n)::BIGINT AS pair_count,
        round(sqrt(greatest(sum((n - e) ** 2 / e + n - e) FILTER (n > 0), 0) / nullif(sum(n) * (
            least(count(DISTINCT x) FILTER (n > 0), count(DISTINCT y) FILTER (n > 0)) - 1), 0)), 6)
            AS cramers_v
    FROM expected GROUP BY pair"""

PROFILE_OUTLIERS = union(
    f"""SELECT {_column_labels_sql(table, column)}, count(*) AS value_count, min(low) AS lower_fence,
        min(high) AS upper_fence, {count_where("v < low")} AS below_count,
        {count_where("v > high")} AS above_count
    FROM (SELECT v, quantile_cont(v, 0.25) OVER () AS q1, quantile_cont(v, 0.75) OVER () AS q3,
        q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high FROM {_numeric_values_sql(table, column)})"""
    for table, column in columns(INTEGER_TYPES)
)

PROFILE_ALERTS = f"""
    WITH profiles AS MATERIALIZED (FROM ({PROFILE_ALL_TABLES}))
    SELECT table_name, column_name, if(distinct_count = 1, 'constant', 'unique') AS alert,
        present_count / row_count AS share
    FROM profiles WHERE distinct_count = 1 OR top_count = 1
    UNION ALL SELECT table_name, column_name, 'often_missing', null_rate
    FROM profiles WHERE null_rate >= 0.2
    UNION ALL SELECT table_name, column_name, 'catch_all_value', top_count / present_count
    FROM profiles
    WHERE 100 * top_count >= present_count AND top_count * distinct_count >= 100 * present_count"""

CHANGE_RATES = union(
    f"""SELECT {_column_labels_sql(table, column)}, count(*) AS repeated_count,
        {count_where("versions > 1")} AS changed_count,
        changed_count / nullif(repeated_count, 0) AS change_rate
    FROM (SELECT count(DISTINCT [{column}]) AS versions FROM {table}
        WHERE {PRIMARY_KEYS[table]} IS NOT NULL GROUP BY {PRIMARY_KEYS[table]} HAVING count(*) > 1)"""
    for table, column in columns()
    if column != PRIMARY_KEYS[table]
)
