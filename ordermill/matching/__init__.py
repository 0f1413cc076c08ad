"""Fuzzy matching and entity resolution for dealers, products and orders."""
