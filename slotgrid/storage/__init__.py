"""Storage layer: shared scratch space and tables with atomic commits."""
