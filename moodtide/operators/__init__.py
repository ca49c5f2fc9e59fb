"""DataFrame-to-DataFrame operators. They take no paths and compose with ``DataFrame.transform``."""
