"""DataFrame -> DataFrame operators of the orders and medallion jobs."""
