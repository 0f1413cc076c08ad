"""Readers and writers for the mail folder, MIME messages, order documents, Parquet, CSV and JDBC."""
