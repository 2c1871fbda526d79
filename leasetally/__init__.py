"""leasetally: monthly count-based lease billing as Spark DataFrame jobs.

Exports of many clients are staged, routed and counted by status; counts and one-off
charges become monthly lines, which are priced and compared with last month's reviewed
lines. A reviewed month is summarised per customer and turned into an invoice upload.
"""

__version__ = "0.1.0"
