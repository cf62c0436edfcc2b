"""Readers and writers for source tables, output tables, rank shards and the indexer's flat files."""
