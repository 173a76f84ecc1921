"""Feature engineering, model training and scoring for tables, text and images on Apache Spark."""

from pyspark import cloudpickle

from foresift import functions, models, operators, plans, session, sources, streaming

__version__ = "0.1.0"

# Pickle the few Python helpers used in tasks by value, so executors don't need this package
# installed. Boosting runs too many jobs for that approach and uses ``ship_package`` instead.
for _module in (functions, models, operators, plans, session, sources, streaming):
    cloudpickle.register_pickle_by_value(_module)
