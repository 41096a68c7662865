"""starmart: a Spark-native retail warehouse and metrics engine.

Raw sales, returns, customer and product files are checked against explicit
contracts, landed with batch stamps, cleansed, versioned as type-2 history and
maintained as incremental facts. A measure layer answers business questions
(revenue, profit, orders, returns, growth, regions, products, customers) with
row-level security, slicers, point-in-time pricing and what-if analysis.

Every operator is a DataFrame function; Catalyst plans the work.
"""

__version__ = "0.1.0"
