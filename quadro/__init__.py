"""quadro: longitudinal school-census, exam and municipal-context panels on Spark.

The package lands raw census, exam and socio-economic tables, harmonises their
yearly layouts, rolls them up into school-year and municipality-year panels,
checks their quality, publishes them (Parquet releases, keyed documents, graph
tables) and runs before/after and correlation studies — all as DataFrame jobs.

Layout:
    functions/  Column-level helpers (parsing, flags, ratios, text normalisation).
    operators/  Generic DataFrame operators (reshape, joins, aggregates, stats,
                quality checks, profiling) that know nothing about schools.
    sources/    Readers and writers: raw tables, CSV scans, Parquet/JSON sinks,
                upserts, file catalogues and checksums.
    plans/      The domain jobs built from the operators: staging, panels,
                serving tables, studies, graph tables, checks and releases.
    streaming/  Incremental landing of census rows with Structured Streaming.
"""

__version__ = "0.1.0"
