"""Text corpus preprocessing for language model training: filtering, deduplication, scoring and packing.

Nothing else in the library depends on this package. Unless an operator documents otherwise, null text
is treated as an empty string, duplicate rows are processed separately, empty input produces empty
output, and output columns overwrite input columns of the same name.
"""
