"""MLlib models trained on structural graph features.

Each job saves its fitted ``PipelineModel``, which can be loaded and applied to the features of
another graph.
"""
