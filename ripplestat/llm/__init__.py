"""Operations that prepare text for training language models, as Spark jobs over whole corpora.

Each module holds one operation with its own interface; ``queries`` runs them
over a folder of ``<table>.parquet`` files with the settings meant for production.
"""
