"""Tokenization: byte-pair encoding and decoding, token counts, and searchable token shards."""
