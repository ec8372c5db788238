SELECT unmapped_purchases AS unmapped_orders FROM unmapped_lifecycle_dates
