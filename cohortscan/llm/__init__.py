"""Operators that turn raw text into training data for language models.

Nothing else in the library imports this package. All operators follow these conventions:

- They select only the columns they need, so other input columns never collide with the output.
- Null text is treated as empty, and invalid UTF-8 is replaced with U+FFFD. Text is never truncated.
- IDs are passed through. Rows with null or duplicate IDs each get a result, like any other row.
- Intermediate results are written to ``spark.checkpoint.dir`` and survive executor loss.
"""
