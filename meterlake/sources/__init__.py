"""Reading and writing meter data: CSV landing folders, raw line tables,
Parquet aggregate folders, CSV exports and catalog tables."""
