"""Jobs: each function takes a SparkSession and the folder holding the input
tables, and returns a DataFrame.  Jobs share intermediate tables through a
per-application workspace (see ``workspace``)."""
