"""SQL text pieces for the reference SQL that tests run in DuckDB.

Each report module carries, beside its Spark code, a plain-SQL statement of
what it computes over the same tables, registered as views under their
table names. The statements deliberately take a different route from the
Spark code (join-back instead of ``max_by``, string slicing instead of
arithmetic) so that the two can catch each other's mistakes. These helpers
return SQL expressions for the encodings and display rules the statements
share.
"""

from __future__ import annotations

# The moment reports describe when run without a clock reading, as SQL.
REPORT_MOMENT_SQL = "TIMESTAMP '2026-06-05 12:00:00'"


def run_start_sql(d: str, t: str) -> str:
    """Timestamp of packed ``yyyyMMdd`` and ``HHmmss`` integers, NULL if invalid."""
    return (
        f"CASE WHEN {d} >= 10000 AND {t} >= 0 AND {t} <= 999999 AND {t} % 100 <= 59 THEN try_strptime("
        f"lpad(CAST({d} AS VARCHAR), 8, '0') || lpad(CAST({t} AS VARCHAR), 6, '0'), "
        f"'%Y%m%d%H%M%S') END"
    )


def duration_sql(d: str) -> str:
    """Seconds of a packed ``DDHHMMSS`` duration."""
    return (
        f"CAST(({d} // 1000000) * 86400 + (({d} // 10000) % 100) * 3600 "
        f"+ (({d} // 100) % 100) * 60 + {d} % 100 AS BIGINT)"
    )


def elapsed_text_sql(s: str) -> str:
    """The reports' elapsed text (days mod 24, hours mod 60, leading zeros cut)."""
    parts = [f"(({s}) // 86400) % 24", f"(({s}) // 3600) % 60", f"(({s}) // 60) % 60", f"({s}) % 60"]
    two = [f"right('0' || CAST({p} AS VARCHAR), 2)" for p in parts]
    return f"ltrim({' || \':\' || '.join(two)}, '0:')"


def recorded_text_sql(d: str) -> str:
    """The failed report's duration text: '0' for 0, else elapsed text of the raw value."""
    return f"CASE WHEN {d} = 0 THEN '0' ELSE {elapsed_text_sql(d)} END"


def description_sql(c: str) -> str:
    """The description with the placeholder blanked."""
    return f"CASE WHEN lower(rtrim({c})) = 'no description available.' THEN '' ELSE {c} END"


def exec_date_sql(d: str, t: str) -> str:
    """``MM/dd/yyyy HH:mm:ss`` spliced from the packed digits as text."""
    ds = f"CAST({d} AS VARCHAR)"
    ts = f"CASE WHEN length(CAST({t} AS VARCHAR)) <= 6 THEN lpad(CAST({t} AS VARCHAR), 6, '0') END"
    return (
        f"substr({ds}, 5, 2) || '/' || substr({ds}, 7, 2) || '/' || substr({ds}, 1, 4) || ' ' || "
        f"substr({ts}, 1, 2) || ':' || substr({ts}, 3, 2) || ':' || substr({ts}, 5, 2)"
    )


def message_pattern_sql(m: str) -> str:
    """The failure message pattern: the same rules, as nested regexp_replace calls."""
    from jobwatch.functions.text import MESSAGE_PATTERN_RULES

    out = m
    for pattern, replacement in MESSAGE_PATTERN_RULES:
        out = f"regexp_replace({out}, '{pattern}', '{replacement}', 'g')"
    return f"trim({out})"
