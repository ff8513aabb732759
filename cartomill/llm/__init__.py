"""Text corpus preparation for LLM training: cleaning, deduplication, mixing and tokenization.

Every operator takes a DataFrame of documents with the columns ``doc_id`` (bigint) and ``text``;
some also read ``lang`` or ``source``. Other columns are ignored regardless of name, and operators
that return documents pass them through unchanged. Empty input produces empty output.
"""
