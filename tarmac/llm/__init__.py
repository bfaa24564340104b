"""Operations for preparing language-model training data.

Search over embeddings, licence scans, sequence packing, source mixing, web
archives, language identification, near-duplicate removal, quality rules,
toxicity filtering and n-gram scoring.  ``tarmac.llm.queries`` binds each of
them to a folder of Parquet tables.
"""
