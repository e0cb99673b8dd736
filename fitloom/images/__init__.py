"""DataFrames of decoded images, one per row: `height`, `width`, `channels` and flat `pixels`."""
