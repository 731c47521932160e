"""Sources and sinks: Parquet tables, the store, inboxes and report workbooks."""
