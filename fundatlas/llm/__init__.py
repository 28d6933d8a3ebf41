"""Operators that turn a raw corpus into training data for language models.

``language_id``         language identification with naive Bayes over hashed character n-grams
``quality_rules``       text statistics and outlier detection by minimum covariance determinant
``quality_classifier``  a factorization machine over word, structure and metadata features
``line_dedup``          cross-document deduplication of line blocks using patience diff
``jaccard_join``        near-duplicate clustering using a MinHash forest and exact verification
``mixing``              resampling of sources to target weights by Poisson replication
``packing``             sequence packing using the minimum bin slack heuristic
``chat``                prefix deduplication and template rendering of logged conversations
``revisits``            web archives with deduplicated payloads
``search``              exact top-k inner product search with block-max pruning
``queries``             jobs that run each operator on a directory of tables

Nothing else in the library depends on this package.
"""
