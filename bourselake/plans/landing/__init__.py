"""Landing zone for exchange downloads: file catalog, feed routing and missing-file detection."""
