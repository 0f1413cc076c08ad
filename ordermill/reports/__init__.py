"""Sales and operations reports on the warehouse.

Sales reports count the same lines as the fact table: those whose order and product exist. They
read from the base tables, so they don't depend on which fact months have been rebuilt.
"""
