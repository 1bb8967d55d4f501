"""Structured Streaming jobs over landing files: registry updates
(``registry``) and message ingest with counts and alerts (``mail``), writing
exactly-once changelogs (``changelog``)."""
