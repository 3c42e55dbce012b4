"""DataFrame -> DataFrame transformations that chain with ``DataFrame.transform``."""
