"""Multi-stage jobs: dump ingest, topic discovery and the table-folder query layer."""
