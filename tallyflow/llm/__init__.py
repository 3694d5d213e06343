"""Operators that turn a raw corpus into training data for language models.

All operators take and return DataFrames, and handle edge cases the same way:

- Null text is treated as an empty string, and long texts are never truncated.
- IDs are integers, but may be null or duplicated. Every input row gets a result, and identical rows get identical results.
- Empty input produces an empty result with the usual schema.
- Other columns pass through regardless of name, unless an output column with the same name overwrites them.
"""
