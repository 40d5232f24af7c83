"""Sources and sinks: the raw zone's object store, archives, CSV and JSON readers,
HTTP fetching, Parquet tables of the lake and the JDBC warehouse."""
