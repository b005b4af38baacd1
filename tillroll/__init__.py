"""tillroll: retail analytics as Spark DataFrame jobs.

Sales, product, inventory and staff reports; customer analytics; basket
analysis; seasonality, forecasting, experiments and funnels; ML features;
star-schema loads and OLAP; order and inventory processing; data quality;
privacy and audit; JSON documents; and Structured Streaming jobs.
"""

__version__ = "0.1.0"
