"""Table maintenance: inserts, updates, deletes, corrections and archiving."""
