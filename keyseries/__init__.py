"""keyseries: a Spark-native store and analytics engine for keyed economic time series.

Every operator is a plain function from DataFrames to a DataFrame. Runnable jobs that read
a folder of stored tables live in :mod:`keyseries.plans`; streaming variants live in
:mod:`keyseries.streaming`.
"""

__version__ = "0.1.0"
