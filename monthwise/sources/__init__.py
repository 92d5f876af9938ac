"""Feed readers, layer writers and load state tracking."""
