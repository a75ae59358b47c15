"""Prepare text corpora for language-model training: clean, deduplicate, mix and tokenize.

Operators read the ``doc_id`` and ``text`` columns unless documented otherwise. Nothing else in the
library depends on this subpackage.
"""
