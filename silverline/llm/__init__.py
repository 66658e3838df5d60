"""Training-data preparation: language, duplicates, contamination, mixing, sharding and scoring."""
