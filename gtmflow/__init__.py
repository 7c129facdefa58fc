"""gtmflow: go-to-market analytics on Spark.

Cleans raw CRM and finance extracts (leads, opportunities, an opportunity change feed and two
monthly expense sheets), conforms them into dimensions and facts, and computes funnels, win and
loss breakdowns, acquisition cost, lifetime value and data-quality checks. Every job is a
DataFrame transformation built from Spark's own functions, so Catalyst plans and optimises it.
"""

__version__ = "0.1.0"
