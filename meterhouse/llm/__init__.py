"""Operators that turn a raw text corpus into training data for language models.

Unless its docstring says otherwise, every operator follows these conventions:

- It takes a DataFrame and the names of its input columns, and processes each text in full.
- Null text is treated as an empty string. Invalid UTF-8 bytes are treated as U+FFFD.
- Text offsets are zero-based and measured in code points. End offsets are exclusive.
- Other columns pass through. An output column replaces an existing column of the same name.
- Empty input produces empty output.
"""
