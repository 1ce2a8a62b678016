"""Hospital network configuration: tables, quality rules, privacy policy and warehouse model."""
