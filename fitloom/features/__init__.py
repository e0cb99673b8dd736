"""Feature preprocessing that is fitted on training data and applied unchanged to every split.

The estimators are `pyspark.ml` stages, so they compose with MLlib estimators in a `Pipeline`, and
the fitted `PipelineModel` can be saved and loaded.
"""
