"""literalake: a PySpark medallion pipeline for results tracked against yearly targets.

Bronze snapshots and a JSON event stream are cleaned into typed Silver tables, turned
into Gold indicators (gap to target, status bands, target horizons, year-over-year change,
state summaries, stream monitoring) and scored with data-quality rules that gate
publication. Everything is expressed with DataFrame operators so Catalyst plans the work.

Sub-packages:
    functions  -- Column-level cleaning and indicator expressions
    operators  -- generic DataFrame operators (versions, joins, aggregates, reshaping)
    sources    -- contracts and lake I/O (CSV landing, Parquet layers, exports)
    streaming  -- event-line validation and the Structured Streaming ingest
    plans      -- the literacy preset: Silver, Gold, quality and end-to-end jobs
"""

__version__ = "0.1.0"
