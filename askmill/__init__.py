"""A Spark warehouse for the questions, answers, users and tags of a question-and-answer site."""

__version__ = "0.1.0"
