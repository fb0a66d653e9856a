"""postscope: Spark jobs for a labelled, multilingual corpus of health posts.

The library cleans raw exports and partitions them by language and class,
profiles the texts, makes repeatable training and validation splits,
trains and applies MLlib text classifiers, and turns predictions and
training logs into metrics and model leaderboards.
"""

__version__ = "0.1.0"
