"""Sources: the exported collections and generated calendar tables."""
