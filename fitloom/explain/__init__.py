"""Model explainability tools.

Unless stated otherwise, a model is any `pyspark.ml` transformer that reads named feature columns
and adds `prediction`.
"""
