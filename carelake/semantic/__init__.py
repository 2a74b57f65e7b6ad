"""The semantic model over the star schema: filters, measures, row-level security and the dashboard."""
