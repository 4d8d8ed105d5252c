"""Preparation of language-model training text: cleaning, deduplication, secrets, mixing, packing.

Each module holds one operator with its own interface, and the report that applies it to
the tables of a corpus folder (documents, embeddings, conversations).
"""
