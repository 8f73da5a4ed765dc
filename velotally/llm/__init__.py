"""Text-corpus operators for preparing training data: quality, duplicates,
contamination, secrets, tokenisation, language models, archives and chats.

Every operator takes DataFrames and plain parameters. `queries` applies them to
a folder of tables.
"""
