"""aerolens: air-traffic snapshot analytics as Spark DataFrame jobs.

The library turns snapshots of tracked flights into an enriched, de-duplicated
table (airports, route distance, aircraft model, airline) and derives
indicators, daily reports, data-quality audits, network analytics and
streaming aggregates from it. Every job is a declarative Spark plan; the
package performs no I/O at import and never creates a session itself.

Layout:
    functions/  column expressions (great-circle distance, UTC time parts, code rules)
    sources/    typed readers and writers (lookups, flights, raw zone, archived lines)
    operators/  reusable DataFrame operators (ranking, lookup joins, graph, upsert logs)
    plans/      the domain queries composed from the operators
    streaming/  Structured Streaming versions of the landing-time jobs
    jobs.py     one entry point per query, taking (spark, tables_dir)
"""

__version__ = "0.1.0"
