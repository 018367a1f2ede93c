"""Preparing web text for language-model training.

Each module holds one operator that takes and returns DataFrames:
``main_text`` (article text of web pages), ``language_id``, ``mixing``
(source mixes to target weights), ``url_rules``, ``near_copies`` (SimHash
links), ``quality``, ``phrase_index`` (benchmark passages in documents),
``repeated_spans`` (long repeated strings), ``outliers`` (rules on text
statistics), ``token_counts``, ``vector_copies`` (near copies of embeddings),
``centroids`` (clusters of embeddings) and ``collocations`` (phrases).  ``jobs``
applies them to whole tables.

Tables are read by the columns an operator names; other columns are ignored,
whatever they are called.  Documents may be null, empty or very long.
"""
