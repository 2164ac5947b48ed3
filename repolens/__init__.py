"""repolens: software-project activity analytics on Apache Spark.

The package turns an archive of repository activity events (pushes, releases,
issues, pull requests, reviews and comments) into normalized, audited tables,
nests the most active repositories into one document each, indexes their text,
and answers fuzzy relevance-ranked searches and calendar-histogram reports.
Every step is a DataFrame job: nothing is collected to the driver.
"""

__all__ = ["schemas"]
