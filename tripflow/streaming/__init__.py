"""Structured Streaming jobs of the chain: both ingests, silver, gold (with its
upsert and change feed), the change stream, and runners that drive them."""
