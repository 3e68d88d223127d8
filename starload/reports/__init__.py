"""Business reports on sales, shops, collections and receivables."""
