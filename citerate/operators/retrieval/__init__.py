"""Retrieval operators: document chunking, embedding, search, prompting and answer generation."""
