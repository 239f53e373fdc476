"""Training-data preparation: extraction, scoring, near-duplicate search, mixing and packing."""
