"""Job definitions. Each job takes a SparkSession and a ``Source`` and returns a DataFrame.

Jobs with additional outputs, such as predictions or reports, write them to the ``output``
directory, which defaults to a new path under the session's shared directory.
"""
