"""Models trained on historical editor, listener and crawler activity.

Each job trains on rows before a cutoff date and scores rows on or after it. It saves the model and
its holdout metrics. Pass ``model_dir`` to score with an existing model instead of retraining.
"""
