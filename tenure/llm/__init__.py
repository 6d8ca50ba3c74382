"""Training-data operators: quality, language, toxicity, duplicates, decontamination, scoring, sharding and packing."""
