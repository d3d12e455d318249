"""Bronze layer: source files ingested as is into date partitions, with lineage metadata."""
