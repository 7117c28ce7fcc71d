"""DataFrame-to-DataFrame operators: sales and account reports, data-quality
diagnostics, constraint checks, inventory reports, lookups and top-k views,
approximate summaries and table-building transforms."""
