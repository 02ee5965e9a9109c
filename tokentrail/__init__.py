"""Load, audit and analyse the marketplace sales of an NFT collection on Spark."""

__version__ = "0.1.0"
