"""Pluggable components: page extractors, text encoders and language models."""
