"""shoplake: a Spark warehouse for a web shop's activity and support data.

Nightly document exports (sessions, click events, support tickets, product
reviews and recommendation lists) are validated, deduplicated and staged,
turned into insert-only fact tables and keyed dimensions, and rolled up into
daily engagement and support marts with reports on top.  Every step is a
DataFrame job: transforms are pure functions from DataFrames to DataFrames,
and reading and writing stay at the edges (``sources``, ``operators.storage``).
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
