"""Prepare text for language-model training: filter, deduplicate, score, pack and shard it.

Unless documented otherwise, an operator takes a DataFrame and returns the same rows with result
columns added. Other columns pass through; any that share a name with a result column are replaced.
Documents have a ``doc_id`` and a ``text``. Both are nullable, and ids need not be unique: rows that
match on both are treated as the same document, and each gets that document's result.

The rest of the library does not depend on this package.
"""
