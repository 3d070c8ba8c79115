"""The sales warehouse: silver cleaning, the gold star schema, reports, checks and loads."""
