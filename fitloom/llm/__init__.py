"""Text corpus preprocessing for language-model training. No other fitloom package depends on it."""
