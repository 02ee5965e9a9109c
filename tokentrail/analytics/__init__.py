"""Analyses of prices, tokens, wallets and the trading network."""
