"""Operators that prepare a text corpus for training language models.

The rest of the library does not depend on this package. Unless an operator documents otherwise:

- it returns one row per input row, preserving duplicate rows and duplicate or null ids;
- null text is treated as an empty string, and text is never truncated;
- empty input produces an empty result with the usual schema;
- other columns pass through, but an output column overwrites an input column of the same name.
"""
