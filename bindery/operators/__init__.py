"""DataFrame transformations on lines, books and words. All can be chained with ``transform``."""
