"""tillroll: customer-retention analytics on retail invoice lines, built on Spark.

The library cleans raw till lines (including one-to-one matching of
cancellations to the sales they undo), builds a checked star schema, and
answers the retention questions of a retailer as Spark DataFrame jobs:
monthly and cohort reports, purchase-gap and churn-horizon studies, leak-free
customer snapshots, RFM segments and their stability, churn models with drift
checks and back-tests, and a prioritised contact list for BI tools.

Every operator takes and returns DataFrames; jobs in ``tillroll.plans`` wire
the operators to a folder of input tables.
"""

from tillroll.params import RetentionParams

__all__ = ["RetentionParams"]
