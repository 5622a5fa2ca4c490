"""wattwise: Spark-native analytics for an energy retailer that also runs shops.

The library is a set of DataFrame-to-DataFrame functions (``operators`` and
``functions``), readers and writers (``sources``), Structured Streaming jobs
(``streaming``) and the business jobs built from them (``plans``): billing
cleansing, RFM scoring, churn and retention, campaign evaluation, time
intelligence and balances, sales reports, validated loads with audit logs,
slowly changing dimensions, incremental loads and migration reconciliation.
"""

__version__ = "0.1.0"
