"""Preparing text corpora for language-model training.

Every module is one operator over DataFrames: ``language`` (language of each
span), ``line_dedup`` (repeated passages), ``simhash`` (near copies of texts),
``embeddings`` (near copies of vectors), ``decontaminate`` (benchmark leaks),
``licenses`` (licence texts and notices), ``bpe`` (byte-pair tokens), ``chat``
(conversation formatting with loss masks), ``ngram_lm`` (text likelihood),
``shards`` (even output shards), ``spelling`` (spelling variants), ``periodic``
(periodic runs of words) and ``neighbours`` (nearest vectors).  ``jobs`` runs them over a folder of tables.
"""
