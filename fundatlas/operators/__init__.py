"""DataFrame-to-DataFrame transformations, compatible with ``DataFrame.transform``."""
