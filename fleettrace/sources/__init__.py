"""Readers and writers: trace archives, the position topic, text tables, serving tables."""
