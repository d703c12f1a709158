"""Column-level helpers: header naming, tiers, ratios and rounding."""
