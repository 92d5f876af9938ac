"""Jobs and reports for each feed.

Each module contains DataFrame transformations, which hold the business logic; an optional job, which
loads deliveries into a data lake; and named queries taking ``(spark, tables)``, which run either of those
against a directory of archived feeds. A ``.sql`` file named after a query defines its result in plain SQL.
"""
