"""Text corpus preprocessing for language-model training: filtering, deduplication, scanning and tokenization.

Every operator takes a DataFrame of documents with an integer `doc_id` and a string `text`. Unless its docstring
says otherwise, it follows these rules:

- It returns one row per input row, with its output columns added. These overwrite input columns of the same name,
  and all other columns pass through regardless of name. Empty input produces empty output.
- Null text is treated as an empty string, and invalid UTF-8 is decoded as U+FFFD. Text is never truncated.
- Rows with the same id and text are treated as one document and all receive the same result. Rows that share
  only the id are different documents. A null id is valid and sorts last.
"""
