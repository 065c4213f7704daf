"""DataFrame operators for each stage of the claims pipeline, from PDF ingestion to adjudication and review."""
