"""Utilities for running jobs reliably on a cluster: shared scratch space, size-checked broadcasts and salted joins."""
