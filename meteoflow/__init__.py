"""meteoflow: Spark jobs that turn polled weather replies into a keyed time-series table.

The flow is

    targets -> fetch -> split bad replies -> typed raw rows (raw zone, by local date)
    raw zone -> unseen files -> project -> parse local time -> constraints
             -> one row per (localtime, location) -> new keys only -> serving table

Every step is a DataFrame -> DataFrame function; reading and writing stay at the edges
(`sources`, `sinks`). `jobs` wires the steps to tables in a folder for batch use and
`streaming` runs the same steps as Structured Streaming queries.
"""

__version__ = "0.1.0"
