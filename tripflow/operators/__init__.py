"""DataFrame -> DataFrame transforms of every layer.

They take and return DataFrames and work unchanged on batch and streaming
inputs, so the streaming jobs and the batch jobs share one definition.
"""
