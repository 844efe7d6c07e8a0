"""DataFrame-to-DataFrame jobs: nested data, staging, enrichment, marts,
reports, incremental maintenance and quality checks."""
