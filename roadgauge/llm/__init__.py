"""Operators that turn a table of raw documents into training data for language models.

========================  ======================================================================
``repeats``               remove repeated passages using suffix arrays
``near_duplicates``       cluster near-duplicate documents by word-shingle similarity
``simhash``               cluster documents by Hamming distance between SimHash fingerprints
``decontamination``       detect exact and fuzzy matches of benchmark items in documents
``quality``               apply line-level filters and reject documents that lose too much text
``class_model``           score documents with a class-based language model
``language``              identify languages with a string kernel
``toxicity``              score toxicity from the nearest labelled neighbours
``urls``                  allow or block URLs using a memory-mapped rule list
``clustering``            cluster embeddings around centroids using exact arithmetic
``importance``            sample documents that resemble a target corpus
``packing``               pack token ids into fixed-length sequences, preserving order
``sharding``              split rows into stratified shards that preserve the data mixture
========================  ======================================================================

Documents are rows with an integer ``doc_id`` and a ``text`` column. Unless documented otherwise, an
operator preserves all input rows and columns, overwriting any column that shares a name with one of
its outputs. Null text is treated as empty, rows with a null or duplicate ``doc_id`` are processed
like any other, and empty input produces empty output.
"""
