"""learnerlake: Spark-native ETL and analytics for an online learning community.

Raw CSV exports (challenges, enrolments, live events, bookings, content folders,
folder access and payments) are landed as all-text raw tables, typed into
staging tables, and turned into reports, dashboard views and analytics jobs.
Everything is expressed with DataFrame operations and Spark's built-in
functions so Catalyst can prune, push down and plan each job.
"""

__version__ = "0.1.0"
