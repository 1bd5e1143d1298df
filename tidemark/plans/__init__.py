"""Ready-made jobs over the order-event tables.

Each job takes a SparkSession and the folder holding the input tables and
returns a DataFrame.  Jobs whose purpose is to store something write it under
the session's checkpoint folder and return the stored table.
"""
