"""Training data preparation for language models: filtering, deduplication, mixing and tokenization.

Each operator module defines a Spark job. The array code that runs inside its tasks is in ``kernels``.
Nothing else in the library imports this package.
"""
