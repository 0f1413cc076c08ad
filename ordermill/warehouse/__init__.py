"""The sales warehouse: tables, idempotent loads, the fact table and corrections."""
