"""Preparing text collections for language-model training.

Each module holds one operator as DataFrame-to-DataFrame functions, with the query
that applies it to a documents table. Long texts are scanned with numpy inside
Arrow batches; Spark partitions, shuffles and joins everything that crosses documents.
"""
