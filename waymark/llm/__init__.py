"""Training-corpus preparation: filtering, deduplication, mixing, packing and archives."""
