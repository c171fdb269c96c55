"""salesmart: a PySpark sales analytics engine.

From raw extracts of a retailer's sales database (an order change feed, resent
order lines, customers who are people or stores, a shared address book and a
versioned catalogue) it builds a dimensional model and answers business
questions on sales, margin, channel, geography and customers.  Everything is a
lazy DataFrame plan; nothing passes through the Spark driver.
"""

from salesmart.sources import Sources

__all__ = ["Sources"]
