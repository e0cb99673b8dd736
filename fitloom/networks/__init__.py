"""Dense neural networks, trained by data-parallel weight averaging."""
