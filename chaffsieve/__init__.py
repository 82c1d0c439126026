"""chaffsieve: near-duplicate removal and admission for chat-message corpora on Spark.

The library turns exported chat messages (one JSON object per line) into a screened,
tokenized corpus, fingerprints every message with a 64-bit SimHash, finds near-duplicate
pairs with a lossless banded Hamming join, keeps the first message of every
near-duplicate neighbourhood, admits only novel messages from later batches or streams,
and keeps a keyed document store current through whole-snapshot upserts. It also fits
and applies the models the pipeline uses (feature hashing, IDF, k-means) and a small
linear-regression toolkit.

Layout:
    sources/    readers and writers: JSON messages, text lines, points, LIBSVM, the store
    functions/  column-level building blocks: cleaning, segmentation, SimHash, JSON
    operators/  DataFrame-to-DataFrame operators: screening, Hamming joins, dedup, models
    plans/      end-to-end jobs over a folder of Parquet tables
    streaming/  Structured Streaming versions of ingestion, upsert and admission
"""

__version__ = "0.1.0"
