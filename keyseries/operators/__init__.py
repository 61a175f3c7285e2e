"""DataFrame-to-DataFrame operators: analytics, catalog, table changes, quality, runs, alerts."""
