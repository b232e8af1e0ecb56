"""Prepare a corpus of documents for training language models.

A *corpus* is a DataFrame with the columns ``doc_id`` and ``text``. Unless an operator documents
otherwise:

- every row is a document, even if its id is null or duplicated, and is never truncated;
- null text is treated as empty, and invalid UTF-8 bytes as U+FFFD;
- an added column overwrites any input column of the same name, and other columns are unchanged;
- an empty corpus produces an empty result with the usual output schema.
"""
