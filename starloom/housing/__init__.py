"""Star schema, reports and models built on house sales and postcode data."""
