"""Operations on text corpora for training data: scoring, cleaning, mixing and sharding."""
