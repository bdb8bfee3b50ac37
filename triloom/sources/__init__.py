"""Data I/O: schema definitions, text file ingestion, versioned outputs and temporary storage."""
