"""SQL text fragments for the DuckDB statements that restate the queries.

The library's queries run on Spark; each important one also has an
independent DuckDB statement (``*_SQL`` constants next to its code) that the
test-suite compares it with.  These helpers spell the shared parsing and
rounding rules in DuckDB's dialect so that every statement applies them in
the same way as the Spark expressions.
"""

from __future__ import annotations

# Exchange-local candle time, e.g. 2024-03-05T09:15:00+05:30 (same rule as
# candela.functions.parsing.EXCHANGE_TS_PATTERN).
TS_REGEX = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\+05:30"
NUMBER_REGEX = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def ts_sql(col: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({col}, '{TS_REGEX}') "
        f"THEN try_strptime(substr({col}, 1, 19), '%Y-%m-%dT%H:%M:%S') END"
    )


def number_sql(col: str) -> str:
    return (
        f"CASE WHEN regexp_full_match(trim({col}), '{NUMBER_REGEX}') "
        f"THEN CAST(trim({col}) AS DOUBLE) END"
    )


def isin_sql(col: str) -> str:
    return f"CASE WHEN strpos({col}, '|') > 0 THEN substr({col}, strpos({col}, '|') + 1) END"


def segment_sql(col: str) -> str:
    return f"CASE WHEN strpos({col}, '|') > 0 THEN substr({col}, 1, strpos({col}, '|') - 1) END"


def r2_sql(expr: str) -> str:
    """Half-up rounding to 2 places of the double's shortest decimal text,
    which is what Spark's ``round`` does for doubles."""
    return f"CAST(round(CAST(CAST(({expr}) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE)"


def div_sql(num: str, den: str) -> str:
    return f"(({num}) / nullif(({den}), 0))"


def exact_mean_r2_sql(col: str) -> str:
    """Mean of non-negative 2-decimal prices, half-up to cents, computed in
    integer cents so it is exact."""
    return (
        f"CASE WHEN count({col}) > 0 THEN "
        f"CAST((2 * sum(CAST(round({col} * 100) AS BIGINT)) + count({col})) // (2 * count({col})) AS DOUBLE) / 100 END"
    )
