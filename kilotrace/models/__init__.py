"""Statistical and machine learning models: weighting, sampling, regression, clustering and prediction."""
