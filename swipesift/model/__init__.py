"""The fraud classifier: its inputs, training, storage, evaluation and explanations."""
