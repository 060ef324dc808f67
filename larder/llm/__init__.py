"""Operations for preparing text corpora for language-model training.

Each module holds one operation with a general DataFrame interface, and one ``run_*``
function that applies it to a folder of stored tables:

``url_rules``        allow and block pages by address, with mined token rules
``secret_scan``      find and mask credentials
``source_mix``       reweigh sources to target word shares
``token_counts``     count byte-level BPE tokens
``quality_rules``    reject documents by a cost-ordered cascade of rules
``toxicity``         score insults, gapped ones included
``quality_grades``   ordinal regression on graded ratings
``vector_search``    exact top-k inner products
``token_ids``        encode and decode documents with chunk reuse
``near_duplicates``  group near copies by word shingles
``language_model``   score texts with a bigram model learned from some of them
``text_search``      rank texts for queries by their words
``whitening``        principal components of vectors with unit variance

Nothing outside this package imports it.
"""
