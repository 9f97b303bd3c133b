"""Readers: journal logs, id lists, published datasets and graph text shards."""
