"""DataFrame-in, DataFrame-out operators for words, catalogues, ratings and models."""
