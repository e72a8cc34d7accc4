"""marketlake: incremental analytics on crypto market quotes, built on Spark.

Raw quote records are landed as JSON text, validated against declarative field
rules, quarantined with their reasons when they fail, merged into a latest-state
table and a daily-snapshot table, and summarised in three daily reports (market
summary, price movers, market dominance). Every stage runs from its own integer
cursor and every run is audited. The same stages run as batch jobs or per
micro-batch of a Structured Streaming query.
"""

from marketlake.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
