"""Operators that prepare training text: one module per operator, ready-made jobs over the document tables in ``jobs``."""
