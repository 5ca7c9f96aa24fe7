"""Readers for the inputs of the chain: CSV history, zone CSV, dropped JSON
files, topic records and stored layers, in batch and as streams."""
