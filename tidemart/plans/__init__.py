"""Jobs built from the operators: marts, reports, ingest and models."""
