"""Prediction, recommendation and clustering models, each trained with Spark on the full history."""
