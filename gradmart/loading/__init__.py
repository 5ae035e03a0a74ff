"""Load raw submissions into dimensions and weekly snapshots, and apply later corrections."""
