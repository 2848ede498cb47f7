"""Writers: text lines, bulk index files and index batches."""
