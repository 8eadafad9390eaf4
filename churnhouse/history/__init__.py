"""Customer history tracking across full snapshots."""
