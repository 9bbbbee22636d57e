"""DuckDB statements of what the jobs return, gathered from beside their code.

Each statement runs over the raw export tables registered as views under
their own names (``user_sessions``, ``event_logs``, ...).  They serve as
independent checks of the Spark jobs.
"""

from __future__ import annotations


def all_sql() -> dict[str, str]:
    from shoplake.plans import oracle_sql

    return dict(oracle_sql.STATEMENTS)
