"""Model work on Spark: tokenizing texts, batch inference and training."""
