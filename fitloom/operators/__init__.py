"""Dataset-agnostic `DataFrame` transformations."""
