"""Operators that turn raw web text into training data: filtering, deduplication, search,
tokenisation, masking and packing, each as a Spark job over whole tables."""
