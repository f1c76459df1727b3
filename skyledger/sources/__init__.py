"""I/O for input and output tables, raw folders, the catalog and the provider API."""
