"""Text corpus preprocessing for language model training.

The operators filter, deduplicate, anonymize, tokenize and pack documents, mine phrases and repair
conversations. They take DataFrames with a ``text`` column, plus an id column where rows must be
identified. :mod:`panelscore.llm.jobs` runs each operator on a directory of tables. The rest of the
library doesn't depend on this package.

Tasks process rows in chunks of about 1 MB and never truncate texts, so memory usage scales with
the longest text rather than the corpus size.
"""
