"""Where data comes from and goes to: declared raw-table schemas and readers,
full-refresh and versioned Parquet tables under the shared folder, intake
settings and CSV line parsing, uploaded CSV files as numbered lines, and CSV
exports."""
