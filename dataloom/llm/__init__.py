"""Jobs that prepare text for training language models: filter, deduplicate, mix, encode."""
