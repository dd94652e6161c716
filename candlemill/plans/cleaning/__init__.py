"""Bar validation, deduplication and export."""
