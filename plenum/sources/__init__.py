"""Source tables: declared schemas, readers, calendars, typed ingestion and incremental loads."""
