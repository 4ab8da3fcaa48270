"""Jobs that prepare text for language-model training: scoring, deduplication, filtering, extraction, packing."""
