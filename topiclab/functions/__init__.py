"""Column-level building blocks: tokenizing, stemming, markup cleaning."""
