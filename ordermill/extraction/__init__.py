"""Extract orders from decoded emails using only column expressions, without Python UDFs or shuffles.

Functions named ``*_columns`` return named expressions for ``withColumns``.
"""
