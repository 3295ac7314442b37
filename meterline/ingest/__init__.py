"""Jobs that ingest the raw feed and monthly files into curated trip tables."""
