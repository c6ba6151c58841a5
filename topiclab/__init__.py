"""topiclab: corpus topic classification on Spark DataFrames.

Reads wiki export dumps, newswire SGML archives and plain text tables, turns
them into term documents (cleaned, tokenized, stemmed), weighs terms by
tf-idf, trains multinomial Naive Bayes models held as sparse tables and
labels new text in batch or as a stream.  Every stage is a DataFrame job.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
