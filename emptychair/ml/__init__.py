"""No-show classifiers, with hyperparameter search and cross-validation for model selection."""
