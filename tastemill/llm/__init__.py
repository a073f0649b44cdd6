"""Text preprocessing for language-model training: filtering, deduplication, mixing, formatting and tokenising.

A documents table has an integer ``doc_id`` and a string ``text``. Unless an operator says otherwise, null text is
treated as empty, each row is a separate document even if its id is null or duplicated, empty input produces empty
output, and extra columns never affect the result, regardless of their names. Invalid UTF-8 never fails a job:
character-based operators read invalid bytes as U+FFFD, and all other operators use the raw bytes.
"""
