"""Prepare text corpora for language-model training: filter, deduplicate, tokenize and search.

Document operators take a DataFrame with an integer ``doc_id`` and a string ``text`` and return
every row with their result columns added. Unless documented otherwise:

- null text is treated as empty, and long text is never truncated;
- ids may be null or duplicated, and rows with the same id and text get the same result;
- a result column overwrites an input column of the same name, and all others pass through;
- an empty input produces an empty result with the usual output schema.
"""
