"""tripcast: a Spark-native engine for monthly taxi-trip analytics.

Raw monthly trip files are cleaned, enriched with time, location and fare
features, profiled, summarised into route statistics, used to train and
compare fare models, turned into bulk or streaming fare quotes, and rolled
into an hourly demand series that is forecast per pickup zone.

Every step is a DataFrame-to-DataFrame function, so Catalyst plans the whole
chain: filters reach the Parquet scan, dimension joins are broadcast, and
aggregations combine map-side before they shuffle.
"""

__version__ = "0.1.0"
