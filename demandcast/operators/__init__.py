"""DataFrame-to-DataFrame operators: curation, selection, forecasting and evaluation."""
