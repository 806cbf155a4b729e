"""DataFrame-to-DataFrame building blocks, chained with ``DataFrame.transform``."""
