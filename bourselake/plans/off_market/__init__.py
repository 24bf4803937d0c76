"""Off-market trades: broker-to-broker trades and cross trades between clients of the same broker."""
