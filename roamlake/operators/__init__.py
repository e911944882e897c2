"""Table operators: spatial joins, ordered per-user sequences, zone counts, social graph."""
