"""Preparing text corpora for language-model training.

Operators for scoring and filtering documents, scanning them for secrets,
licences and personal data, extracting text from pages, removing benchmark
passages and near duplicates, and mixing sources.  Each works on a DataFrame
and keeps its working set spread over the executors.
"""
