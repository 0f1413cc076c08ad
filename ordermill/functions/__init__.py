"""Column expressions for text, amounts, dates, customer names and the mail log."""

from pyspark.sql import Column

ColumnOrName = Column | str
