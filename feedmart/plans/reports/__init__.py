"""Reports on cost, views and review scores, read from the star schema."""
