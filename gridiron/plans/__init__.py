"""Complete jobs ``job(spark, root, **params) -> DataFrame`` over a dataset root."""
