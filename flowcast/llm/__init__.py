"""Operators that turn web pages and documents into training data for language models.

The rest of flowcast does not depend on this package. ``queries`` applies each operator to the tables in a data folder.

All operators share these conventions. Null text is treated as an empty string, and text is always processed in full.
A word is a sequence of characters other than ASCII whitespace. Empty input produces an empty result. When an operator
passes input columns through, an added column overwrites any input column of the same name; no other names are reserved.
"""
