"""Generic DataFrame transformations, independent of the graduate survey domain."""
