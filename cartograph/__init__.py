"""cartograph: e-commerce event analytics on Apache Spark.

Loads shop event logs and product catalogues into a deduplicated, enriched
warehouse and computes activity, sales, price and customer reports, customer
segments and k-means / PCA clusterings from it.  Every operator is a function
from DataFrame to DataFrame built on Spark SQL and MLlib; the job functions in
``cartograph.plans.jobs`` read the source tables from a folder and run one
report end to end.
"""

__version__ = "0.1.0"
