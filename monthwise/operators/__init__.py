"""Feed-agnostic DataFrame operators. Each takes the DataFrame as its first argument, for use with ``df.transform``."""
