"""Daily ingestion: route each landed file to the reader for its feed."""
