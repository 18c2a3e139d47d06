"""wordloom: text mining as Spark DataFrame jobs.

Plain functions that take and return DataFrames and chain with
``DataFrame.transform``: line and web-page corpora, tokens and n-grams,
frequencies and TF-IDF, lexicon sentiment, phi correlations and word graphs,
LDA topic models with topic-count metrics, GloVe embeddings, sketches and
streaming ingest.
"""

__version__ = "0.1.0"
