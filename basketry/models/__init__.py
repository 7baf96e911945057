"""Models trained on order histories."""
