"""Raw bar ingestion: quote requests, API responses and staging files."""
