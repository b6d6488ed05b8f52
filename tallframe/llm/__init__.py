"""Prepare text corpora for language-model training: filter, deduplicate, tokenize and pack.

Documents are rows with ``doc_id`` (long) and ``text`` columns. Per-document operators are column
expressions, so the caller aliases the result. All other operators first select the columns they
need, so extra input columns never cause name collisions. Nothing else in the library imports this
package.
"""
