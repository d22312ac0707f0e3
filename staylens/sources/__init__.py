"""Raw scrape tables: declared schemas, readers and landing."""
