"""Sources: declared table schemas, validated loading and delimited text."""
