"""Text-corpus preparation for language-model training, on Spark DataFrames."""
