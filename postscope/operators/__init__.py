"""DataFrame -> DataFrame operators for corpora, predictions, reports and training logs."""
