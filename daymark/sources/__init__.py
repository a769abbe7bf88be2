"""Readers and writers: raw shards, impression tables, versioned outputs and prediction files."""
