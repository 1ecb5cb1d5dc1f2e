"""The literacy preset: contracts, Silver tables, Gold products, quality rules and jobs."""
