"""Reading landed feed pages, the Parquet store, and writing JSON reports."""
