"""Predictive models, each evaluated on held-out data against a simple baseline."""
