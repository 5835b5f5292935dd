"""End-to-end jobs over a folder of tables, the full-refresh ingest and incremental merges."""
