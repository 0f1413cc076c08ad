"""End-to-end jobs that process an email folder into CSV outputs and load either into the warehouse."""
