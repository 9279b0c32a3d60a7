"""tidemark: market-data loading jobs as Spark DataFrame plans.

Landed vendor feeds (price bars, option chains, quote payloads, tagged feed
messages, news responses, web pages, statements, FX bars and factor rows) are
turned into clean, queryable tables.  Every operator is a function from
DataFrames to a DataFrame over all symbols at once; the jobs in
``tidemark.plans`` compose them with the sinks in ``tidemark.sinks`` and the
streams in ``tidemark.streaming`` run the same plans incrementally.
"""

__all__ = ["functions", "sources", "sinks", "operators", "plans", "streaming"]
