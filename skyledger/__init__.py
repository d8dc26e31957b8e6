"""skyledger: analytics for a seat-booking flight marketplace, written as Spark jobs.

Raw extracts (orders, trips, customers, groups, aircraft and a nested aircraft
catalogue) are cleaned into staged tables, modelled into a star schema
(customer, aircraft and route dimensions, order and trip facts, a daily growth
mart) and summarised into governed metrics. Incremental refresh, backfills,
change-feed application, landing, streaming and data-quality checks are all
DataFrame operations that Catalyst plans and Spark distributes.
"""

__version__ = "0.1.0"
