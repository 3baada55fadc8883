"""The star schema: a staging view, comic and date dimensions, and a fact table."""
