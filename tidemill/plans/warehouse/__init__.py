"""The sales warehouse: a star schema over marketplace orders, and the queries that read it."""
