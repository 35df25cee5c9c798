"""Operations on large text and embedding corpora for training-data pipelines."""
