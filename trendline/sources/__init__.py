"""Table schemas, readers, writers and stored-page parsing."""
