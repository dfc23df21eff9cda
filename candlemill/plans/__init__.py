"""Batch jobs: each reads a layer of the lake, applies operators and writes the next layer."""
