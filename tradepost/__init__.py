"""Marketplace analytics on Spark.

The shop keeps ten tables (accounts, categories, products, inventory, carts,
cart_items, reviews, review_votes, shop_orders, order_items) plus a command log
(user_actions).  Every read in this package answers a question for all
sellers, buyers or products at once, and every write applies a whole table of
commands in ``seq`` order, as if one at a time, with Spark joins, grouping and
windows.

Packages:

* ``sources``    -- table schemas, loading, snapshots, CSV/JDBC/SQL access
* ``functions``  -- column helpers shared by the queries
* ``operators``  -- read queries (catalog, inventory, orders, analytics, ...)
* ``plans``      -- command jobs that produce new table states
* ``streaming``  -- Structured Streaming jobs
"""

from tradepost.session import build_session, checkpoint_dir
from tradepost.sources.tables import Shop, open_shop

__all__ = ["Shop", "open_shop", "build_session", "checkpoint_dir"]
