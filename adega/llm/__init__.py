"""Preparing text corpora for language-model training.

Each module holds one operator over a table of documents (or vectors, or
conversations): a general function on DataFrames, and a ``run(spark, folder)``
that applies it to the stored table and returns a digest of the result.

* ``token_counts`` - exact token count at every prefix of a text.
* ``personal_data`` - spans of personal data, confirmed by checksums and context.
* ``packing`` - training sequences of fixed length with little padding.
* ``token_files`` - Huffman-coded token files with independent blocks.
* ``host_rules`` - quality rules per text and per host.
* ``near_copies`` - near copies by SimHash fingerprints.
* ``vector_search`` - exact top-k inner-product search with a metric tree.
* ``pieces`` - SentencePiece ids of giant texts, computed chunk by chunk.
* ``language`` - language of a text, by family and then by language.
* ``perspectives`` - chat transcripts seen from every participant.
* ``manifest`` - Merkle root of a dataset, with a proof for every row.
* ``mixing`` - training order of sources mixed to target weights.
* ``clusters`` - exact centroid clustering of vectors.

Functions that run inside tasks import this package, so executors need it on
their Python path. Tokenizer files are read by path on the executors.
"""
