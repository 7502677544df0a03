"""Training data preparation for language models: extraction, filtering, deduplication, mixing and encoding.

Nothing else in the library depends on this package.

Reporting operators read only their documented input columns and return only their own output columns. Operators that
filter or repeat rows pass all input columns through unchanged. In both cases, extra input columns may have any name.
"""
