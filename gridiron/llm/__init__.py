"""Operators for preparing language-model training corpora with Spark.

Every module offers ``DataFrame -> DataFrame`` steps plus one job
``(spark, root)`` over the ``documents``, ``embeddings``, ``pages`` or
``benchmark`` tables below a dataset root.
"""
