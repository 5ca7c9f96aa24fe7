"""Preparation of training corpora: documents, web pages, embeddings and chats.

Every module holds one operation as a function of DataFrames; ``jobs`` runs
each of them over a folder of input tables. Nothing outside this subpackage
depends on it.
"""
