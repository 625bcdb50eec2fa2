"""paysift: payment-transaction screening on Apache Spark.

Decodes transaction events, flags those that are unusually large or made
somewhere other than the user's last legitimate transaction within a short
time, and turns the screened history into per-window exports, reconciliation
reports, fraud breakdowns and monitoring views.  Everything is a plain
DataFrame -> DataFrame function or a Structured Streaming query; nothing runs
on import.
"""

__version__ = "0.1.0"
