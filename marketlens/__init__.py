"""marketlens: Spark-native analytics for marketplace order data.

The package turns the raw marketplace exports (orders, customers, items,
reviews, payments, products, sellers and the category translation) into
business reports: revenue trends, cohort retention, RFM segments, category
and seller scorecards, delivery impact on reviews, lifetime value tiers,
repeat-purchase funnels, regional scorecards and payment mix.

Every report is a lazy DataFrame built from built-in Spark expressions, so
Catalyst prunes columns, pushes filters into the Parquet scans and plans the
joins; nothing is collected to the driver except bounded samples used to
split global orderings into balanced ranges.
"""

from marketlens.sources.tables import ShopTables, load_tables

__all__ = ["ShopTables", "load_tables"]
